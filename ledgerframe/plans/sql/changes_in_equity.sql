, rows_ AS (
  SELECT company, CASE WHEN root_type = 'Equity' THEN account END AS account, posting_date, debit, credit
  FROM signed WHERE root_type IN ('Equity', 'Income', 'Expense') AND posting_date <= DATE '2024-12-31'
),
years AS (
  SELECT r.company, p.period_end, r.account,
    coalesce(sum(credit - debit) FILTER (year(posting_date) < year(period_end)), 0) AS opening,
    coalesce(sum(credit) FILTER (year(posting_date) = year(period_end)), 0) AS up,
    coalesce(sum(debit) FILTER (year(posting_date) = year(period_end)), 0) AS down
  FROM rows_ r CROSS JOIN periods p GROUP BY ALL
)
SELECT company, period_end, account, CAST(opening AS DECIMAL(38, 9)),
  CAST(CASE WHEN account IS NULL THEN greatest(up - down, 0) ELSE up END AS DECIMAL(38, 9)),
  CAST(CASE WHEN account IS NULL THEN greatest(down - up, 0) ELSE down END AS DECIMAL(38, 9)),
  CAST(opening + up - down AS DECIMAL(38, 9))
FROM years
