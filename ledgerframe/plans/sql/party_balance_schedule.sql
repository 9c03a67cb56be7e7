-- Invoices settled one after another: what negative amounts leave of each, earliest due date first.
, owed AS (
  SELECT s.company, s.account, l.party, a.account_type, coalesce(l.due_date, s.posting_date) AS due, s.name,
    CASE a.account_type WHEN 'Receivable' THEN s.debit - s.credit ELSE s.credit - s.debit END AS amount
  FROM signed s JOIN live l ON l.name = s.name JOIN account a ON a.company = s.company AND a.name = s.account
  WHERE a.account_type IN ('Receivable', 'Payable') AND s.posting_date <= DATE '2024-12-31'
),
settled AS (
  SELECT *, DATE '2024-12-31' - due AS late, greatest(0, least(amount,
      sum(greatest(amount, 0)) OVER (PARTITION BY company, account, party ORDER BY due, name)
      + sum(least(amount, 0)) OVER (PARTITION BY company, account, party))) AS still_open
  FROM owed
)
SELECT company, account, party, account_type, CAST(sum(amount) AS DECIMAL(38, 9)),
  CAST(coalesce(sum(still_open) FILTER (late <= 0), 0) AS DECIMAL(38, 9)),
  CAST(coalesce(sum(still_open) FILTER (late BETWEEN 1 AND 30), 0) AS DECIMAL(38, 9)),
  CAST(coalesce(sum(still_open) FILTER (late BETWEEN 31 AND 60), 0) AS DECIMAL(38, 9)),
  CAST(coalesce(sum(still_open) FILTER (late BETWEEN 61 AND 90), 0) AS DECIMAL(38, 9)),
  CAST(coalesce(sum(still_open) FILTER (late > 90), 0) AS DECIMAL(38, 9)),
  CAST(greatest(0, -sum(amount)) AS DECIMAL(38, 9))
FROM settled GROUP BY company, account, party, account_type
