-- Shared definitions for the reference SQL (DuckDB dialect): current posting
-- versions, live postings, the chart walked down from its roots, and the
-- signed balance-sheet postings up to the report end.
WITH RECURSIVE
cur AS (
  SELECT * FROM gl_entry
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY modified DESC) = 1
),
live AS (SELECT * FROM cur WHERE is_cancelled = 0 AND docstatus = 1),
tree AS (
  SELECT company, name AS account, 0 AS depth, [name] AS path, root_type AS rt, is_group
  FROM account WHERE parent_account IS NULL OR parent_account = ''
  UNION ALL
  SELECT a.company, a.name, t.depth + 1, list_append(t.path, a.name), coalesce(a.root_type, t.rt), a.is_group
  FROM account a JOIN tree t ON a.company = t.company AND a.parent_account = t.account
),
hier AS (
  SELECT *, row_number() OVER (PARTITION BY company ORDER BY path) AS position FROM tree
),
booked AS (
  SELECT l.* FROM live l LEFT JOIN company c ON c.name = l.company
  WHERE l.finance_book IS NULL OR l.finance_book = '' OR l.finance_book = c.default_finance_book
),
signed AS (
  SELECT b.name, b.company, b.account, h.rt AS root_type, b.posting_date, b.debit, b.credit,
    CASE WHEN h.rt IN ('Asset', 'Expense') THEN b.debit - b.credit ELSE b.credit - b.debit END AS amount
  FROM booked b JOIN hier h ON h.company = b.company AND h.account = b.account
),
scan AS (
  SELECT * FROM signed
  WHERE posting_date <= DATE '2024-12-31' AND root_type IN ('Asset', 'Liability', 'Equity')
),
periods AS (
  SELECT row_number() OVER (ORDER BY year_end_date) - 1 AS period_idx, year_end_date AS period_end
  FROM fiscal_year WHERE name IN ('2022', '2023', '2024')
),
bsacc AS (SELECT * FROM hier WHERE rt IN ('Asset', 'Liability', 'Equity')),
rollup AS (
  SELECT b.company, b.account, b.rt AS root_type, b.depth, p.period_idx, p.period_end,
    coalesce((
      SELECT sum(s.amount) FROM scan s JOIN hier d ON d.company = s.company AND d.account = s.account
      WHERE s.company = b.company AND list_contains(d.path, b.account) AND s.posting_date <= p.period_end
    ), 0) AS balance
  FROM bsacc b CROSS JOIN periods p
),
nonzero AS (SELECT DISTINCT company, account FROM rollup WHERE balance <> 0),
kept AS (
  SELECT DISTINCT b.company, b.account, b.rt AS root_type, b.depth, b.position, b.is_group
  FROM nonzero z JOIN hier h ON h.company = z.company AND h.account = z.account
  JOIN bsacc b ON b.company = z.company AND list_contains(h.path, b.account)
),
present AS (SELECT DISTINCT company, root_type FROM kept),
totals AS (
  SELECT pr.company, pr.root_type, p.period_idx, p.period_end,
    coalesce((SELECT sum(s.amount) FROM scan s WHERE s.company = pr.company AND s.root_type = pr.root_type
              AND s.posting_date <= p.period_end), 0) AS total
  FROM present pr CROSS JOIN periods p
),
per_period AS (
  SELECT c.company, p.period_idx, p.period_end,
    coalesce((SELECT sum(total) FROM totals t WHERE t.company = c.company AND t.period_idx = p.period_idx AND t.root_type = 'Asset'), 0) AS a,
    coalesce((SELECT sum(total) FROM totals t WHERE t.company = c.company AND t.period_idx = p.period_idx AND t.root_type = 'Liability'), 0) AS l,
    coalesce((SELECT sum(total) FROM totals t WHERE t.company = c.company AND t.period_idx = p.period_idx AND t.root_type = 'Equity'), 0) AS e
  FROM (SELECT DISTINCT company FROM present WHERE root_type = 'Asset') c CROSS JOIN periods p
),
provisional AS (
  SELECT company, period_idx, period_end, a - (l + e) AS amount,
    CASE WHEN max(CASE WHEN a - (l + e) <> 0 THEN 1 ELSE 0 END) OVER (PARTITION BY company) = 1
         THEN 'Provisional Profit / Loss (Credit)' END AS account_name,
    sum(a - (l + e)) OVER (PARTITION BY company) AS total,
    a - (l + e) + l + e AS credit_amount,
    sum(a - (l + e) + l + e) OVER (PARTITION BY company) AS credit_total
  FROM per_period
),
skeleton AS (
  SELECT k.company, CASE k.root_type WHEN 'Asset' THEN 0 WHEN 'Liability' THEN 1 ELSE 2 END AS sec, 0 AS kind,
    k.position AS pos, 'account' AS row_kind, k.root_type, k.account, a.account_name, a.parent_account,
    k.depth AS indent, k.is_group = 1 AS is_group
  FROM kept k JOIN account a ON a.company = k.company AND a.name = k.account
  UNION ALL
  SELECT company, CASE root_type WHEN 'Asset' THEN 0 WHEN 'Liability' THEN 1 ELSE 2 END, 1, 0, 'section_total',
    root_type, NULL, CASE root_type WHEN 'Asset' THEN 'Total Asset (Debit)' WHEN 'Liability' THEN 'Total Liability (Credit)'
    ELSE 'Total Equity (Credit)' END, NULL, NULL, false
  FROM present
  UNION ALL
  SELECT company, CASE root_type WHEN 'Asset' THEN 0 WHEN 'Liability' THEN 1 ELSE 2 END, 2, 0, 'spacer',
    NULL, NULL, NULL, NULL, NULL, NULL
  FROM present
  UNION ALL
  SELECT DISTINCT company, 3, 1, 0, 'provisional', NULL, NULL, account_name, NULL, NULL, false FROM provisional
  UNION ALL
  SELECT DISTINCT company, 3, 2, 0, 'total_credit', NULL, NULL, 'Total (Credit)', NULL, NULL, false FROM provisional
),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY company ORDER BY sec, kind, pos) AS INTEGER) AS row_no,
    CASE WHEN row_kind = 'spacer' THEN '' ELSE coalesce(account, root_type, row_kind) END AS line_key
  FROM skeleton
),
assembled AS (
  SELECT n.company, n.row_no, n.row_kind, n.root_type, n.account, n.account_name, n.parent_account,
    CAST(n.indent AS INTEGER) AS indent, n.is_group, p.period_end,
    CAST(CASE n.row_kind
      WHEN 'account' THEN (SELECT r.balance FROM rollup r WHERE r.company = n.company AND r.account = n.account AND r.period_idx = p.period_idx)
      WHEN 'section_total' THEN (SELECT t.total FROM totals t WHERE t.company = n.company AND t.root_type = n.root_type AND t.period_idx = p.period_idx)
      WHEN 'provisional' THEN (SELECT v.amount FROM provisional v WHERE v.company = n.company AND v.period_idx = p.period_idx)
      WHEN 'total_credit' THEN (SELECT v.credit_amount FROM provisional v WHERE v.company = n.company AND v.period_idx = p.period_idx)
    END AS DECIMAL(38, 9)) AS amount
  FROM numbered n CROSS JOIN periods p
)
