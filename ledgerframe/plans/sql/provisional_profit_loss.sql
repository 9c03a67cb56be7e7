SELECT company, period_end, account_name, CAST(amount AS DECIMAL(38, 9)) AS amount, CAST(total AS DECIMAL(38, 9)) AS total
FROM provisional
