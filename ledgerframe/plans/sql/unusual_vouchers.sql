, posted AS (
  SELECT DISTINCT b.company, b.voucher_type, b.voucher_no, b.account FROM booked b JOIN hier h ON h.company = b.company AND h.account = b.account
),
vouchers AS (SELECT DISTINCT company, voucher_type, voucher_no FROM posted),
n_all AS (SELECT company, count(*) AS n FROM vouchers GROUP BY company),
n_one AS (SELECT company, account, count(*) AS n FROM posted GROUP BY ALL),
met AS (
  SELECT a.company, a.voucher_type, a.voucher_no, a.account AS account_a, b.account AS account_b
  FROM posted a JOIN posted b ON a.company = b.company AND a.voucher_type IS NOT DISTINCT FROM b.voucher_type
    AND a.voucher_no IS NOT DISTINCT FROM b.voucher_no AND a.account < b.account
),
lifts AS (
  SELECT m.company, account_a, account_b, count(*) AS together,
    CAST(count(*) AS HUGEINT) * 1000000000000000000000000 // (any_value(x.n)::HUGEINT * any_value(y.n)) AS digits,
    any_value(t.n) * count(*) / (any_value(x.n) * any_value(y.n)) AS lift
  FROM met m JOIN n_all t USING (company) JOIN n_one x ON x.company = m.company AND x.account = account_a
  JOIN n_one y ON y.company = m.company AND y.account = account_b
  GROUP BY ALL
),
judged AS (
  SELECT m.*, together, digits, lift FROM met m JOIN lifts USING (company, account_a, account_b)
  QUALIFY row_number() OVER (PARTITION BY company, voucher_type, voucher_no ORDER BY digits, account_a, account_b) = 1
)
SELECT company, voucher_type, voucher_no, account_a, account_b, together, lift, rank() OVER (PARTITION BY company ORDER BY digits)
FROM judged
