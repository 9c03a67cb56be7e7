, rates AS (
  SELECT from_currency, to_currency, exchange_rate, date,
    row_number() OVER (PARTITION BY from_currency, to_currency ORDER BY date DESC, name ASC) AS rk
  FROM currency_exchange WHERE for_selling = 1 AND date <= DATE '2024-12-31'
)
SELECT c.name AS company, c.default_currency AS from_currency,
  CASE WHEN c.default_currency = 'USD' THEN 1.0 WHEN d.exchange_rate IS NOT NULL THEN d.exchange_rate ELSE 1.0 / r.exchange_rate END AS rate,
  CASE WHEN c.default_currency = 'USD' THEN NULL ELSE coalesce(d.date, r.date) END AS rate_date,
  c.default_currency <> 'USD' AND d.exchange_rate IS NULL AND r.exchange_rate IS NOT NULL AS inverse
FROM company c
LEFT JOIN rates d ON d.rk = 1 AND d.from_currency = c.default_currency AND d.to_currency = 'USD'
LEFT JOIN rates r ON r.rk = 1 AND r.from_currency = 'USD' AND r.to_currency = c.default_currency
