SELECT l.company, l.account,
  CASE WHEN a.name IS NULL THEN 'unknown' WHEN a.is_group = 1 THEN 'group' ELSE 'disabled' END AS issue,
  count(*) AS rows, CAST(sum(l.debit) AS DECIMAL(38, 9)) AS total_debit, CAST(sum(l.credit) AS DECIMAL(38, 9)) AS total_credit
FROM live l LEFT JOIN account a ON a.company = l.company AND a.name = l.account
WHERE a.name IS NULL OR a.is_group = 1 OR a.disabled = 1
GROUP BY ALL
