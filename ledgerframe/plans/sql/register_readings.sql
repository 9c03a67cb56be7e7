, hours AS (
  SELECT user_id AS register, date_trunc('day', ts) AS day, date_trunc('hour', ts) AS hour, count(*) AS sales, sum(CAST(value AS DECIMAL(38, 9))) AS total
  FROM (SELECT DISTINCT * FROM events)
  WHERE event_type = 'purchase' AND ts IS NOT NULL AND user_id IS NOT NULL AND isfinite(value) GROUP BY ALL
),
days AS (SELECT register, day, sum(sales) AS sales, sum(total) AS total FROM hours GROUP BY ALL)
SELECT register, 'X', hour + INTERVAL 1 HOUR, NULL, sum(sales) OVER d, CAST(sum(total) OVER d AS DOUBLE), CAST(sum(total) OVER r AS DOUBLE)
FROM hours WINDOW d AS (PARTITION BY register, day ORDER BY hour), r AS (PARTITION BY register ORDER BY hour)
UNION ALL
SELECT register, 'Z', day + INTERVAL 1 DAY, row_number() OVER r, sales, CAST(total AS DOUBLE), CAST(sum(total) OVER r AS DOUBLE)
FROM days WINDOW r AS (PARTITION BY register ORDER BY day)
