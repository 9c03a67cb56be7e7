, unclosed AS (
  SELECT company, CAST(round(round(a, 2) - round(l, 2) - round(e, 2), 2) AS DECIMAL(38, 2)) AS unclosed
  FROM (
    SELECT company,
      coalesce(sum(CASE WHEN root_type = 'Asset' THEN amount END), 0) AS a,
      coalesce(sum(CASE WHEN root_type = 'Liability' THEN amount END), 0) AS l,
      coalesce(sum(CASE WHEN root_type = 'Equity' THEN amount END), 0) AS e
    FROM signed WHERE posting_date < DATE '2022-01-01' GROUP BY company
  ) WHERE round(round(a, 2) - round(l, 2) - round(e, 2), 2) <> 0
),
base AS (
  SELECT company, row_no, row_kind, root_type, account,
    CASE account_name WHEN 'Total Asset (Debit)' THEN 'Total Current Assets (Debit)'
         WHEN 'Total Liability (Credit)' THEN 'Total Current Liabilities (Credit)' ELSE account_name END AS account_name,
    parent_account, indent, is_group, period_end, amount, row_no * 2 AS ord
  FROM assembled
),
with_line AS (
  SELECT b.company, b.row_no, b.row_kind, b.root_type, b.account, b.account_name, b.parent_account, b.indent, b.is_group,
    b.period_end, CASE WHEN b.row_kind = 'provisional' AND u.unclosed IS NOT NULL THEN b.amount - u.unclosed ELSE b.amount END AS amount,
    b.ord
  FROM base b LEFT JOIN unclosed u ON u.company = b.company
  UNION ALL
  SELECT u.company, NULL, 'unclosed', NULL, NULL, 'Unclosed Fiscal Years Profit / Loss (Credit)', NULL, NULL, NULL, p.period_end,
    u.unclosed, (SELECT max(row_no) FROM assembled a WHERE a.company = u.company AND a.row_kind = 'spacer') * 2 + 1
  FROM unclosed u CROSS JOIN periods p WHERE u.company IN (SELECT company FROM present)
)
SELECT company, CAST(dense_rank() OVER (PARTITION BY company ORDER BY ord) AS INTEGER) AS row_no, row_kind, root_type, account,
  account_name, parent_account, indent, is_group, period_end, CAST(amount AS DECIMAL(38, 9)) AS amount
FROM with_line
