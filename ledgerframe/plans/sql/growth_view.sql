SELECT company, row_no, period_end, amount,
  CASE WHEN prev IS NULL OR prev = 0 OR amount IS NULL THEN NULL
       ELSE 100.0 * CAST(amount - prev AS DOUBLE) / abs(CAST(prev AS DOUBLE)) END AS growth
FROM (SELECT *, lag(amount) OVER (PARTITION BY company, row_no ORDER BY period_end) AS prev FROM (SELECT company, row_no, row_kind, root_type, account, CASE account_name WHEN 'Total Asset (Debit)' THEN 'Total Current Assets (Debit)' WHEN 'Total Liability (Credit)' THEN 'Total Current Liabilities (Credit)' ELSE account_name END AS account_name, parent_account, indent, is_group, period_end, amount FROM assembled))
WHERE row_kind <> 'spacer'
