SELECT company, account, root_type,
  CAST(sum(CASE WHEN posting_date < DATE '2024-01-01' THEN debit - credit ELSE 0 END) AS DECIMAL(38, 9)) AS opening,
  CAST(sum(CASE WHEN posting_date >= DATE '2024-01-01' THEN debit ELSE 0 END) AS DECIMAL(38, 9)) AS debit,
  CAST(sum(CASE WHEN posting_date >= DATE '2024-01-01' THEN credit ELSE 0 END) AS DECIMAL(38, 9)) AS credit,
  CAST(sum(debit - credit) AS DECIMAL(38, 9)) AS closing
FROM signed WHERE posting_date <= DATE '2024-12-31'
GROUP BY company, account, root_type
