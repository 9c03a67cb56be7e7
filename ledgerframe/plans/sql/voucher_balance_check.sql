SELECT company, voucher_type, voucher_no, CAST(sum(debit) AS DECIMAL(38, 9)) AS total_debit,
  CAST(sum(credit) AS DECIMAL(38, 9)) AS total_credit, CAST(sum(debit) - sum(credit) AS DECIMAL(38, 9)) AS difference,
  count(*) AS rows
FROM live GROUP BY company, voucher_type, voucher_no HAVING sum(debit) <> sum(credit)
