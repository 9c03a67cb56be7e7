SELECT s.company, s.root_type, p.period_end,
  CAST(sum(CASE WHEN s.posting_date <= p.period_end THEN s.amount ELSE 0 END) AS DECIMAL(38, 9)) AS total
FROM scan s CROSS JOIN periods p
GROUP BY s.company, s.root_type, p.period_end
