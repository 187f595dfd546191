-- Surplus rows per candidate key of raw orders (NULLs equal).
SELECT key_name, rows, distinct_keys, rows - distinct_keys AS surplus, (rows - distinct_keys) / rows AS surplus_share FROM (
  SELECT 'order_id' AS key_name, (SELECT count(*) FROM raw_orders) AS rows, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM raw_orders)) AS distinct_keys
  UNION ALL SELECT 'order_version', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM (SELECT DISTINCT order_id, updated_at FROM raw_orders))
  UNION ALL SELECT 'whole_row', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)))
