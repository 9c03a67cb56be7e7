SELECT name, modified, count(*) AS copies, any_value(company) AS company, any_value(voucher_no) AS voucher_no
FROM gl_entry GROUP BY name, modified HAVING count(*) > 1
