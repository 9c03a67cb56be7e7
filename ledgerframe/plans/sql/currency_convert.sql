, rates AS (
  SELECT from_currency, to_currency, exchange_rate,
    row_number() OVER (PARTITION BY from_currency, to_currency ORDER BY date DESC, name ASC) AS rk
  FROM currency_exchange WHERE for_selling = 1 AND date <= DATE '2024-12-31'
),
company_rate AS (
  SELECT c.name AS company,
    CAST(round(CAST(CASE WHEN c.default_currency = 'USD' THEN 1.0 WHEN d.exchange_rate IS NOT NULL THEN d.exchange_rate
         ELSE 1.0 / r.exchange_rate END AS DECIMAL(38, 20)), 9) AS DECIMAL(13, 9)) AS r9
  FROM company c
  LEFT JOIN rates d ON d.rk = 1 AND d.from_currency = c.default_currency AND d.to_currency = 'USD'
  LEFT JOIN rates r ON r.rk = 1 AND r.from_currency = 'USD' AND r.to_currency = c.default_currency
),
balances AS (
  SELECT a.company, a.account, p.period_end,
    sum(CASE WHEN s.posting_date <= p.period_end THEN s.amount ELSE 0 END) AS balance
  FROM (SELECT DISTINCT company, account FROM scan) a
  JOIN scan s ON s.company = a.company AND s.account = a.account CROSS JOIN periods p
  GROUP BY a.company, a.account, p.period_end
)
SELECT b.company, b.account, b.period_end, CAST(round(CAST(b.balance AS DECIMAL(25, 9)) * cr.r9, 2) AS DECIMAL(38, 2)) AS balance_usd
FROM balances b LEFT JOIN company_rate cr ON cr.company = b.company
