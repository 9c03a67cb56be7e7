, known AS (
  SELECT * FROM gl_entry WHERE modified < TIMESTAMP '2024-02-01'
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY modified DESC) = 1
),
counting AS (
  SELECT v.name, v.company, v.account, h.rt, h.path, v.is_new,
    if(h.rt = 'Asset', v.debit - v.credit, v.credit - v.debit) AS amount
  FROM (SELECT *, false AS is_new FROM known UNION ALL SELECT *, true FROM cur) v
  JOIN hier h ON h.company = v.company AND h.account = v.account
  LEFT JOIN company c ON c.name = v.company
  WHERE v.is_cancelled = 0 AND v.docstatus = 1 AND v.posting_date <= DATE '2023-12-31'
    AND h.rt IN ('Asset', 'Liability', 'Equity')
    AND (coalesce(v.finance_book, '') = '' OR v.finance_book = c.default_finance_book)
),
own AS (
  SELECT coalesce(n.company, o.company) AS company, coalesce(n.rt, o.rt) AS rt, coalesce(n.path, o.path) AS path,
    coalesce(o.amount, 0) AS reported, if(o.name IS NULL, n.amount, 0) AS added, if(n.name IS NULL, -o.amount, 0) AS removed,
    if(n.name IS NULL OR o.name IS NULL, 0, n.amount - o.amount) AS changed, coalesce(n.amount, 0) AS restated
  FROM (SELECT * FROM counting WHERE is_new) n FULL JOIN (SELECT * FROM counting WHERE NOT is_new) o
    ON n.name = o.name AND n.company = o.company AND n.account = o.account
),
rolled AS (
  SELECT company, account, sum(reported) AS reported, sum(added) AS added, sum(removed) AS removed,
    sum(changed) AS changed, sum(restated) AS restated
  FROM (SELECT *, unnest(path) AS account FROM own) GROUP BY company, account
),
seen AS (
  SELECT DISTINCT r.company, unnest(h.path) AS account FROM rolled r JOIN hier h USING (company, account)
  WHERE reported <> 0 OR added <> 0 OR removed <> 0 OR changed <> 0 OR restated <> 0
),
shown AS (
  SELECT b.company, b.rt, b.account, b.depth, b.position, reported, added, removed, changed, restated
  FROM seen JOIN bsacc b USING (company, account) LEFT JOIN rolled r USING (company, account)
),
sections AS (
  SELECT s.company, s.rt, coalesce(sum(reported), 0) AS reported, coalesce(sum(added), 0) AS added,
    coalesce(sum(removed), 0) AS removed, coalesce(sum(changed), 0) AS changed, coalesce(sum(restated), 0) AS restated
  FROM (SELECT DISTINCT company, rt FROM shown) s LEFT JOIN own USING (company, rt) GROUP BY ALL
),
derived AS (
  SELECT company, sum(if(rt = 'Asset', reported, -reported)) AS reported, sum(if(rt = 'Asset', added, -added)) AS added,
    sum(if(rt = 'Asset', removed, -removed)) AS removed, sum(if(rt = 'Asset', changed, -changed)) AS changed,
    sum(if(rt = 'Asset', restated, -restated)) AS restated
  FROM sections GROUP BY company HAVING bool_or(rt = 'Asset')
),
lines AS (
  SELECT company, list_position(['Asset', 'Liability', 'Equity'], rt) AS sec, 0 AS kind, position, 'account' AS row_kind, rt AS root_type,
    account, NULL AS label, depth, coalesce(reported, 0) AS reported, coalesce(added, 0) AS added, coalesce(removed, 0) AS removed,
    coalesce(changed, 0) AS changed, coalesce(restated, 0) AS restated
  FROM shown
  UNION ALL
  SELECT company, list_position(['Asset', 'Liability', 'Equity'], rt), 1, 0, 'section_total', rt, NULL,
    CASE rt WHEN 'Asset' THEN 'Total Current Assets (Debit)' WHEN 'Liability' THEN 'Total Current Liabilities (Credit)' ELSE 'Total Equity (Credit)' END,
    NULL, reported, added, removed, changed, restated
  FROM sections
  UNION ALL
  SELECT company, list_position(['Asset', 'Liability', 'Equity'], rt), 2, 0, 'spacer', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM sections
  UNION ALL
  SELECT company, 4, 0, 0, 'provisional', NULL, NULL,
    if(reported <> 0 OR added <> 0 OR removed <> 0 OR changed <> 0 OR restated <> 0, 'Provisional Profit / Loss (Credit)', NULL), NULL,
    reported, added, removed, changed, restated
  FROM derived
  UNION ALL
  SELECT d.company, 4, 1, 0, 'total_credit', NULL, NULL, 'Total (Credit)', NULL,
    s.reported, s.added, s.removed, s.changed, s.restated
  FROM derived d JOIN sections s ON s.company = d.company AND s.rt = 'Asset'
)
SELECT l.company, row_number() OVER (PARTITION BY l.company ORDER BY sec, kind, position) AS row_no, row_kind, l.root_type, l.account,
  coalesce(a.account_name, label), depth, reported, added, removed, changed, restated
FROM lines l LEFT JOIN account a ON a.company = l.company AND a.name = l.account
