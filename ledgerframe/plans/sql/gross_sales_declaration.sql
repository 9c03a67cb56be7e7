, customers AS (
  SELECT s.company, l.voucher_no, CASE WHEN min(l.party) = max(l.party) THEN min(l.party) END AS customer
  FROM signed s JOIN live l ON l.name = s.name WHERE l.voucher_type = 'Sales Invoice' GROUP BY ALL
)
SELECT s.company, year(s.posting_date) AS year, l.branch, quarter(s.posting_date) AS quarter, c.customer,
  grouping(l.branch) = 1, grouping(quarter(s.posting_date)) = 1, grouping(c.customer) = 1,
  CAST(sum(s.credit - s.debit) AS DECIMAL(38, 9)), count(DISTINCT l.voucher_no)
FROM signed s JOIN live l ON l.name = s.name JOIN customers c ON c.company = s.company AND c.voucher_no = l.voucher_no
WHERE l.voucher_type = 'Sales Invoice' AND s.root_type = 'Income'
GROUP BY s.company, year(s.posting_date), CUBE (l.branch, quarter(s.posting_date), c.customer)
