SELECT company, row_no, period_end, account_name AS old_name,
  CASE account_name WHEN 'Total Asset (Debit)' THEN 'Total Current Assets (Debit)' ELSE 'Total Current Liabilities (Credit)' END AS new_name
FROM assembled WHERE account_name IN ('Total Asset (Debit)', 'Total Liability (Credit)')
