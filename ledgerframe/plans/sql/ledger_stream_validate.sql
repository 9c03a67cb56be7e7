SELECT g.name, g.modified, count(*) AS copies,
  any_value(CASE
    WHEN c.name IS NULL THEN 'unknown_company'
    WHEN a.name IS NULL THEN 'unknown_account'
    WHEN a.is_group = 1 THEN 'group_account'
    WHEN g.debit < 0 OR g.credit < 0 THEN 'negative_amount'
    WHEN g.debit <> 0 AND g.credit <> 0 THEN 'both_sides'
  END) AS reason
FROM gl_entry g
LEFT JOIN company c ON c.name = g.company
LEFT JOIN account a ON a.company = g.company AND a.name = g.account
GROUP BY g.name, g.modified
