SELECT company, account, CAST(sum(debit) AS DECIMAL(38, 9)) AS debit, CAST(sum(credit) AS DECIMAL(38, 9)) AS credit,
  CAST(sum(debit) - sum(credit) AS DECIMAL(38, 9)) AS balance, count(*) AS postings
FROM live GROUP BY company, account
