SELECT name, company, account, root_type, posting_date, CAST(amount AS DECIMAL(38, 9)) AS amount FROM scan
