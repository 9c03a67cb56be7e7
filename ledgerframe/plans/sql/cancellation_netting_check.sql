SELECT company, voucher_type, voucher_no, count(*) AS cancelled_rows,
  CAST(sum(debit - credit) AS DECIMAL(38, 9)) AS net, sum(debit - credit) = 0 AS nets_to_zero
FROM cur WHERE is_cancelled = 1 GROUP BY company, voucher_type, voucher_no
