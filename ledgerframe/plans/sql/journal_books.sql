, vouchers AS (
  SELECT l.company, l.voucher_type, l.voucher_no, min(l.posting_date) AS posting_date,
    CASE WHEN count(DISTINCT l.party) = 1 THEN min(l.party) END AS party, sum(l.debit) AS total,
    coalesce(sum(l.debit - l.credit) FILTER (a.account_type = 'Tax'), 0) AS tax,
    coalesce(sum(l.debit - l.credit) FILTER (a.account_type IN ('Cash', 'Bank')), 0) AS cash
  FROM signed s JOIN live l ON l.name = s.name JOIN account a ON a.company = s.company AND a.name = s.account
  GROUP BY ALL
),
entered AS (
  SELECT *, CASE WHEN voucher_type = 'Sales Invoice' THEN 'Sales' WHEN voucher_type = 'Purchase Invoice' THEN 'Purchases'
    WHEN cash > 0 THEN 'Cash Receipts' WHEN cash < 0 THEN 'Cash Disbursements' ELSE 'General Journal' END AS book
  FROM vouchers
)
SELECT company, book, row_number() OVER (PARTITION BY company, book ORDER BY posting_date, voucher_no, voucher_type) AS entry_no,
  posting_date, voucher_type, voucher_no, party, CAST(total AS DECIMAL(38, 9)),
  CAST(CASE book WHEN 'Sales' THEN -tax WHEN 'Purchases' THEN tax END AS DECIMAL(38, 9)), CAST(cash AS DECIMAL(38, 9))
FROM entered
