, numbers AS (
  SELECT left(voucher_no, length(voucher_no) - length(digits)) AS series, CAST(digits AS BIGINT) AS number, count(*) AS vouchers
  FROM (SELECT DISTINCT company, voucher_type, voucher_no, regexp_extract(voucher_no, '[0-9]{1,18}$') AS digits FROM gl_entry)
  WHERE digits <> '' GROUP BY ALL
),
steps AS (SELECT *, lag(number) OVER (PARTITION BY series ORDER BY number) AS before FROM numbers)
SELECT series, 'gap', before + 1, number - 1, number - before - 1 FROM steps WHERE number > before + 1
UNION ALL
SELECT series, 'repeat', number, number, vouchers FROM numbers WHERE vouchers > 1
