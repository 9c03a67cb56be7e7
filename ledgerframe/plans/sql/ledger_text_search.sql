, texts AS MATERIALIZED (
  SELECT 'document' AS source, CAST(doc_id AS VARCHAR) AS id, text FROM documents
  UNION ALL
  SELECT 'remark', min(s.name), l.remarks FROM signed s JOIN live l ON l.name = s.name WHERE l.remarks IS NOT NULL GROUP BY l.remarks
),
words AS (
  SELECT source, id, lower(unnest(found)) AS word, len(found) AS len FROM (SELECT source, id, regexp_extract_all(text, '[\p{L}\p{Nd}]+') AS found FROM texts)
),
counts AS MATERIALIZED (SELECT source, id, word, len, count(*) AS f FROM words GROUP BY ALL),
sources AS MATERIALIZED (SELECT source, count(*) AS n_texts, avg(len) AS mean FROM (SELECT DISTINCT source, id, len FROM words) GROUP BY source),
holding AS MATERIALIZED (SELECT source, word, count(*) AS n FROM counts GROUP BY ALL),
searches AS MATERIALIZED (
  SELECT DISTINCT search, lower(unnest(regexp_extract_all(search, '[\p{L}\p{Nd}]+'))) AS word FROM (
    SELECT text AS search FROM benchmark UNION SELECT unnest(['cash advance', 'audit finding', 'según revisión']))
),
scored AS (
  SELECT q.search, c.source, c.id, sum(ln(1 + (s.n_texts - h.n + 0.5) / (h.n + 0.5)) * 2.2 * c.f / (c.f + 0.3 + 0.9 * c.len / s.mean)) AS score
  FROM searches q JOIN counts c ON c.word = q.word JOIN holding h ON h.source = c.source AND h.word = c.word JOIN sources s ON s.source = c.source
  GROUP BY ALL
)
SELECT search, source, row_number() OVER (PARTITION BY search, source ORDER BY round(score, 9) DESC, id) AS rank, id, score
FROM scored QUALIFY rank <= 10
