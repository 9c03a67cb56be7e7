, typed AS (
  SELECT s.*, l.voucher_type, l.voucher_no, a.account_type, a.account_name, coalesce(a.account_type IN ('Cash', 'Bank'), false) AS is_cash
  FROM signed s JOIN live l ON l.name = s.name JOIN account a ON a.company = s.company AND a.name = s.account
  WHERE s.posting_date <= DATE '2024-12-31'
),
ends AS (
  SELECT company, period_end, coalesce(sum(debit - credit) FILTER (year(posting_date) < year(period_end)), 0) AS opening,
    coalesce(sum(debit - credit) FILTER (posting_date <= period_end), 0) AS closing
  FROM typed CROSS JOIN periods WHERE is_cash GROUP BY ALL
),
flows AS (
  SELECT t.company, p.period_end, t.account,
    CASE WHEN t.account_type = 'Fixed Asset' THEN 'Investing' WHEN t.root_type = 'Equity' OR t.account_name = 'Loans Payable' THEN 'Financing'
      ELSE 'Operating' END AS activity, sum(t.credit - t.debit) AS amount
  FROM typed t JOIN periods p ON year(t.posting_date) = year(p.period_end)
  WHERE NOT t.is_cash AND (t.company, t.voucher_type, t.voucher_no) IN (SELECT (company, voucher_type, voucher_no) FROM typed WHERE is_cash)
  GROUP BY ALL
)
SELECT company, period_end, 'flow' AS row_kind, account, activity, CAST(amount AS DECIMAL(38, 9)) FROM flows
UNION ALL SELECT company, period_end, 'opening', NULL, NULL, CAST(opening AS DECIMAL(38, 9)) FROM ends
UNION ALL SELECT company, period_end, 'closing', NULL, NULL, CAST(closing AS DECIMAL(38, 9)) FROM ends
UNION ALL SELECT e.company, e.period_end, 'unexplained', NULL, NULL, CAST(e.closing - e.opening - coalesce(
    (SELECT sum(amount) FROM flows f WHERE f.company = e.company AND f.period_end = e.period_end), 0) AS DECIMAL(38, 9)) FROM ends e
