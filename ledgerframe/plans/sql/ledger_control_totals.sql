SELECT company, CAST(year(posting_date) AS INTEGER) AS posting_year, count(*) AS rows,
  CAST(sum(debit) AS DECIMAL(38, 9)) AS total_debit, CAST(sum(credit) AS DECIMAL(38, 9)) AS total_credit,
  CAST(sum(debit) - sum(credit) AS DECIMAL(38, 9)) AS difference
FROM live GROUP BY company, year(posting_date)
