SELECT company, name AS account, is_group = 1 AS is_group, schedule AS schedule_raw,
  CASE WHEN schedule IN (SELECT 'SCHED ' || i FROM range(1, 24) t(i)) AND is_group = 1 THEN schedule END AS schedule,
  CASE WHEN schedule IS NULL OR schedule = '' THEN 'none'
       WHEN schedule IN (SELECT 'SCHED ' || i FROM range(1, 24) t(i)) AND is_group = 1 THEN 'valid'
       WHEN schedule IN (SELECT 'SCHED ' || i FROM range(1, 24) t(i)) THEN 'on_leaf'
       ELSE 'invalid' END AS tag_status
FROM account
