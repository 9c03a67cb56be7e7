, ended AS (
  SELECT s.company, s.account, s.debit - s.credit AS net, (
    SELECT max({'start': f.year_start_date, 'name': f.name, 'ended': f.year_end_date}) FROM fiscal_year f
    WHERE f.disabled = 0 AND s.posting_date BETWEEN f.year_start_date AND f.year_end_date
      AND (list_contains(f.companies, s.company)
           OR (len(f.companies) = 0 AND NOT EXISTS (
                SELECT 1 FROM fiscal_year g WHERE g.disabled = 0 AND list_contains(g.companies, s.company)
                  AND s.posting_date BETWEEN g.year_start_date AND g.year_end_date)))) AS y
  FROM signed s WHERE s.root_type IN ('Income', 'Expense')
),
nets AS (
  SELECT company, y, account, sum(net) AS net FROM ended WHERE y.ended <= DATE '2024-12-31' GROUP BY ALL HAVING sum(net) <> 0
),
entries AS (
  SELECT company, y, 'close' AS row_kind, account, -net AS net FROM nets
  UNION ALL
  SELECT company, y, 'result', (
    SELECT min(h.account) FROM hier h JOIN account a ON a.company = h.company AND a.name = h.account
    WHERE h.company = nets.company AND h.rt = 'Equity' AND h.is_group = 0 AND a.account_name = 'Retained Earnings'), sum(net)
  FROM nets GROUP BY company, y
)
SELECT company, y.name, row_kind, account, y.ended, greatest(net, 0), greatest(-net, 0) FROM entries
