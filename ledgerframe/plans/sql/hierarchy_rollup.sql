SELECT company, account, root_type, CAST(depth AS INTEGER) AS depth, period_end, CAST(balance AS DECIMAL(38, 9)) AS balance
FROM rollup
