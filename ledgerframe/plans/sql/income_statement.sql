, moved AS (
  SELECT s.company, s.account, s.root_type, year(s.posting_date) AS y, s.amount, h.path
  FROM signed s JOIN hier h ON h.company = s.company AND h.account = s.account
  WHERE s.root_type IN ('Income', 'Expense') AND year(s.posting_date) BETWEEN 2022 AND 2024
),
tree_sums AS (
  SELECT h.company, h.account, h.rt AS root_type, h.depth, h.position, p.period_end,
    coalesce((SELECT sum(amount) FROM moved m WHERE m.company = h.company AND list_contains(m.path, h.account) AND m.y = year(p.period_end)), 0) AS amount
  FROM hier h CROSS JOIN periods p WHERE h.rt IN ('Income', 'Expense')
),
shown AS (
  SELECT DISTINCT t.company, t.account FROM tree_sums t WHERE EXISTS (
    SELECT 1 FROM tree_sums z JOIN hier h ON h.company = z.company AND h.account = z.account
    WHERE z.amount <> 0 AND z.company = t.company AND list_contains(h.path, t.account))
),
lines AS (
  SELECT company, if(root_type = 'Income', 0, 1) AS sec, position, period_end, 'account' AS row_kind, root_type, account, depth AS indent, amount
  FROM tree_sums SEMI JOIN shown USING (company, account)
  UNION ALL
  SELECT g.company, if(g.root_type = 'Income', 0, 1), NULL, p.period_end, 'section_total', g.root_type, NULL, NULL,
    coalesce((SELECT sum(amount) FROM moved m WHERE m.company = g.company AND m.root_type = g.root_type AND m.y = year(p.period_end)), 0)
  FROM (SELECT DISTINCT company, root_type FROM tree_sums SEMI JOIN shown USING (company, account)) g CROSS JOIN periods p
  UNION ALL
  SELECT g.company, 2, NULL, p.period_end, 'profit', NULL, NULL, NULL,
    coalesce((SELECT sum(if(root_type = 'Income', amount, -amount)) FROM moved m WHERE m.company = g.company AND m.y = year(p.period_end)), 0)
  FROM (SELECT DISTINCT company FROM shown) g CROSS JOIN periods p
)
SELECT l.company, dense_rank() OVER (PARTITION BY l.company ORDER BY sec, position NULLS LAST) AS row_no, period_end, row_kind, l.root_type, l.account,
  CASE row_kind WHEN 'account' THEN a.account_name WHEN 'profit' THEN 'Profit for the year'
    ELSE if(l.root_type = 'Income', 'Total Income (Credit)', 'Total Expense (Debit)') END, indent, CAST(amount AS DECIMAL(38, 9))
FROM lines l LEFT JOIN account a ON a.company = l.company AND a.name = l.account
