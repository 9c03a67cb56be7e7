SELECT a.company, a.account, a.root_type, p.period_end,
  CAST(sum(CASE WHEN s.posting_date <= p.period_end THEN s.amount ELSE 0 END) AS DECIMAL(38, 9)) AS balance
FROM (SELECT DISTINCT company, account, root_type FROM scan) a
JOIN scan s ON s.company = a.company AND s.account = a.account
CROSS JOIN periods p
GROUP BY a.company, a.account, a.root_type, p.period_end
