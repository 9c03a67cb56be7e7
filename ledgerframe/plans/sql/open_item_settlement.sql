-- Items and settlements laid end to end along each party's running total meet where their stretches overlap.
, owed AS (
  SELECT s.company, s.account, l.party, s.name, s.posting_date, coalesce(l.due_date, s.posting_date) AS due,
    CASE a.account_type WHEN 'Receivable' THEN s.debit - s.credit ELSE s.credit - s.debit END AS amount
  FROM signed s JOIN live l ON l.name = s.name JOIN account a ON a.company = s.company AND a.name = s.account
  WHERE a.account_type IN ('Receivable', 'Payable') AND s.posting_date <= DATE '2024-12-31'
),
items AS (
  SELECT *, sum(amount) OVER (PARTITION BY company, account, party ORDER BY due, name) AS upto FROM owed WHERE amount > 0
),
settlements AS (
  SELECT * REPLACE (-amount AS amount), sum(-amount) OVER (PARTITION BY company, account, party ORDER BY posting_date, name) AS upto
  FROM owed WHERE amount < 0
),
met AS (
  SELECT i.company, i.account, i.party, i.name AS item, s.name AS settlement,
    least(i.upto, s.upto) - greatest(i.upto - i.amount, s.upto - s.amount) AS amount
  FROM items i JOIN settlements s ON s.company = i.company AND s.account = i.account AND s.party IS NOT DISTINCT FROM i.party
    AND i.upto - i.amount < s.upto AND s.upto - s.amount < i.upto
)
SELECT company, account, party, item, settlement, CAST(amount AS DECIMAL(38, 9)) FROM (
  SELECT * FROM met
  UNION ALL
  SELECT company, account, party, name, NULL, amount - coalesce((SELECT sum(m.amount) FROM met m WHERE m.item = i.name), 0) FROM items i
  UNION ALL
  SELECT company, account, party, NULL, name, amount - coalesce((SELECT sum(m.amount) FROM met m WHERE m.settlement = s.name), 0) FROM settlements s
) WHERE amount > 0
