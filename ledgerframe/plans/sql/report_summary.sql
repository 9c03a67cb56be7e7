SELECT s.company,
  CAST(coalesce((SELECT total FROM totals t WHERE t.company = s.company AND t.root_type = 'Asset' AND t.period_idx = 2), 0) AS DECIMAL(38, 9)) AS total_asset,
  CAST(coalesce((SELECT total FROM totals t WHERE t.company = s.company AND t.root_type = 'Liability' AND t.period_idx = 2), 0) AS DECIMAL(38, 9)) AS total_liability,
  CAST(coalesce((SELECT total FROM totals t WHERE t.company = s.company AND t.root_type = 'Equity' AND t.period_idx = 2), 0) AS DECIMAL(38, 9)) AS total_equity,
  CAST(coalesce((SELECT amount FROM provisional v WHERE v.company = s.company AND v.period_idx = 2), 0) AS DECIMAL(38, 9)) AS provisional,
  CASE WHEN coalesce((SELECT amount FROM provisional v WHERE v.company = s.company AND v.period_idx = 2), 0) > 0 THEN 'Green' ELSE 'Red' END AS indicator,
  CAST(coalesce((SELECT total FROM totals t WHERE t.company = s.company AND t.root_type = 'Asset' AND t.period_idx = 2), 0)
     - coalesce((SELECT total FROM totals t WHERE t.company = s.company AND t.root_type = 'Liability' AND t.period_idx = 2), 0)
     + coalesce((SELECT total FROM totals t WHERE t.company = s.company AND t.root_type = 'Equity' AND t.period_idx = 2), 0) AS DECIMAL(38, 9)) AS primitive_summary,
  c.default_currency AS currency
FROM (SELECT DISTINCT company FROM present) s LEFT JOIN company c ON c.name = s.company
