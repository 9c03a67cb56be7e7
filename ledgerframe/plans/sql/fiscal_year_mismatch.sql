SELECT name, company, posting_date, fiscal_year, expected_fiscal_year FROM (
  SELECT l.name, l.company, l.posting_date, l.fiscal_year,
    (SELECT f.name FROM fiscal_year f
     WHERE f.disabled = 0 AND l.posting_date BETWEEN f.year_start_date AND f.year_end_date
       AND (list_contains(f.companies, l.company)
            OR (len(f.companies) = 0 AND NOT EXISTS (
                 SELECT 1 FROM fiscal_year g WHERE g.disabled = 0 AND list_contains(g.companies, l.company)
                   AND l.posting_date BETWEEN g.year_start_date AND g.year_end_date)))
     ORDER BY f.year_start_date DESC, f.name DESC LIMIT 1) AS expected_fiscal_year
  FROM live l
) WHERE fiscal_year IS NULL OR fiscal_year IS DISTINCT FROM expected_fiscal_year
