SELECT company, row_no, any_value(row_kind) AS row_kind, any_value(account) AS account, any_value(account_name) AS account_name,
  any_value(indent) AS indent,
  max(CASE WHEN year(period_end) = 2022 THEN amount END) AS "2022",
  max(CASE WHEN year(period_end) = 2023 THEN amount END) AS "2023",
  max(CASE WHEN year(period_end) = 2024 THEN amount END) AS "2024",
  CAST(CASE WHEN any_value(row_kind) = 'spacer' THEN NULL
       WHEN any_value(row_kind) IN ('provisional', 'total_credit') THEN sum(amount)
       ELSE max(CASE WHEN year(period_end) = 2024 THEN amount END) END AS DECIMAL(38, 9)) AS total
FROM (SELECT company, row_no, row_kind, root_type, account, CASE account_name WHEN 'Total Asset (Debit)' THEN 'Total Current Assets (Debit)' WHEN 'Total Liability (Credit)' THEN 'Total Current Liabilities (Credit)' ELSE account_name END AS account_name, parent_account, indent, is_group, period_end, amount FROM assembled) GROUP BY company, row_no
