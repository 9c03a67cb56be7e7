, taxes AS (
  SELECT s.company, date_trunc('quarter', s.posting_date) AS q,
    sum(if(a.account_name = 'Output VAT', s.credit - s.debit, 0)) AS output_tax,
    sum(if(a.account_name = 'Input VAT', s.debit - s.credit, 0)) AS input_tax
  FROM signed s JOIN account a ON a.company = s.company AND a.name = s.account
  WHERE a.account_name IN ('Output VAT', 'Input VAT') AND s.posting_date <= DATE '2024-12-31' GROUP BY ALL
),
quarters AS (
  SELECT company, unnest(generate_series(min(q)::TIMESTAMP, TIMESTAMP '2024-10-01', INTERVAL 3 MONTH))::DATE AS q FROM taxes GROUP BY company
),
filled AS (
  SELECT company, q, coalesce(output_tax, 0) AS output_tax, coalesce(input_tax, 0) AS input_tax,
    row_number() OVER (PARTITION BY company ORDER BY q) AS n
  FROM quarters LEFT JOIN taxes USING (company, q)
),
carried AS (
  SELECT *, CAST(0 AS DECIMAL(38, 9)) AS carried_in, CAST(greatest(input_tax - output_tax, 0) AS DECIMAL(38, 9)) AS carried_out
  FROM filled WHERE n = 1
  UNION ALL
  SELECT f.*, c.carried_out, CAST(greatest(f.input_tax - f.output_tax + c.carried_out, 0) AS DECIMAL(38, 9))
  FROM carried c JOIN filled f ON f.company = c.company AND f.n = c.n + 1
)
SELECT company, CAST(q + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE), output_tax, input_tax, carried_in,
  greatest(output_tax - input_tax - carried_in, 0), carried_out
FROM carried
