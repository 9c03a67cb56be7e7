SELECT company, row_no, row_kind, root_type, account,
  CASE account_name WHEN 'Total Asset (Debit)' THEN 'Total Current Assets (Debit)'
                    WHEN 'Total Liability (Credit)' THEN 'Total Current Liabilities (Credit)'
                    ELSE account_name END AS account_name,
  parent_account, indent, is_group, period_end, amount
FROM assembled
