, entries AS (
  SELECT s.company, s.account, s.debit, s.credit, row_number() OVER w AS entry_no,
    sum(s.debit - s.credit) OVER (w ROWS UNBOUNDED PRECEDING) AS balance
  FROM signed s JOIN live l ON l.name = s.name
  WINDOW w AS (PARTITION BY s.company, s.account ORDER BY s.posting_date, l.voucher_no, s.name)
),
pages AS (
  SELECT company, account, min(entry_no) AS first_entry, max(entry_no) AS last_entry, sum(debit) AS debit, sum(credit) AS credit,
    max_by(balance, entry_no) AS carried
  FROM entries GROUP BY company, account, (entry_no - 1) // 40
)
SELECT company, row_number() OVER (PARTITION BY company ORDER BY account, first_entry), account, first_entry, last_entry,
  CAST(carried - debit + credit AS DECIMAL(38, 9)), CAST(debit AS DECIMAL(38, 9)), CAST(credit AS DECIMAL(38, 9)), CAST(carried AS DECIMAL(38, 9))
FROM pages
