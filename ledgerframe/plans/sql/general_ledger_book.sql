SELECT s.company, s.account,
  row_number() OVER w AS entry_no, s.name, s.posting_date, l.voucher_type, l.voucher_no, l.party, l.remarks, s.debit, s.credit,
  CAST(sum(s.debit - s.credit) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(38, 9)) AS balance
FROM signed s JOIN live l ON l.name = s.name
WINDOW w AS (PARTITION BY s.company, s.account ORDER BY s.posting_date, l.voucher_no, s.name)
