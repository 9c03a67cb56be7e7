SELECT company, account, CAST(depth AS INTEGER) AS depth, path, CAST(position AS INTEGER) AS position, rt AS root_type,
  is_group = 1 AS is_group
FROM hier
