SELECT v.company, v.period_end, CAST(v.amount AS DECIMAL(38, 9)) AS provisional,
  CAST(coalesce((SELECT sum(CASE WHEN s.root_type = 'Income' THEN s.amount ELSE -s.amount END) FROM signed s
     WHERE s.company = v.company AND s.root_type IN ('Income', 'Expense') AND s.posting_date <= v.period_end), 0) AS DECIMAL(38, 9)) AS income_minus_expense,
  CAST(v.amount - coalesce((SELECT sum(CASE WHEN s.root_type = 'Income' THEN s.amount ELSE -s.amount END) FROM signed s
     WHERE s.company = v.company AND s.root_type IN ('Income', 'Expense') AND s.posting_date <= v.period_end), 0) AS DECIMAL(38, 9)) AS difference
FROM provisional v
