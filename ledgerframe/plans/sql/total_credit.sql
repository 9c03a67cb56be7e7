SELECT company, period_end, 'Total (Credit)' AS account_name, CAST(credit_amount AS DECIMAL(38, 9)) AS amount,
  CAST(credit_total AS DECIMAL(38, 9)) AS total, true AS warn_if_negative
FROM provisional
