SELECT company,
  CAST(CASE WHEN round(round(a, 2) - round(l, 2) - round(e, 2), 2) <> 0 THEN round(round(a, 2) - round(l, 2) - round(e, 2), 2) END AS DECIMAL(38, 2)) AS unclosed,
  CASE WHEN round(round(a, 2) - round(l, 2) - round(e, 2), 2) <> 0 THEN 'Previous Financial Year is not closed' END AS message
FROM (
  SELECT company,
    coalesce(sum(CASE WHEN root_type = 'Asset' THEN amount END), 0) AS a,
    coalesce(sum(CASE WHEN root_type = 'Liability' THEN amount END), 0) AS l,
    coalesce(sum(CASE WHEN root_type = 'Equity' THEN amount END), 0) AS e
  FROM signed WHERE posting_date < DATE '2022-01-01' GROUP BY company
)
