SELECT t.company, CASE t.root_type WHEN 'Asset' THEN 'Assets' WHEN 'Liability' THEN 'Liabilities' ELSE 'Equity' END AS series,
  t.period_end, CAST(t.total AS DECIMAL(38, 9)) AS value, 'line' AS chart_type, c.default_currency AS currency
FROM totals t LEFT JOIN company c ON c.name = t.company
