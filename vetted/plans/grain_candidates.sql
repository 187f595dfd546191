-- Candidate keys of raw orders ranked by distinct share.
WITH c AS (
  SELECT 'order_id' AS candidate, 1 AS column_count, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM raw_orders)) / (SELECT count(*) FROM raw_orders) AS distinct_share
  UNION ALL SELECT 'order_id,updated_at', 2, (SELECT count(*) FROM (SELECT DISTINCT order_id, updated_at FROM raw_orders)) / (SELECT count(*) FROM raw_orders)
  UNION ALL SELECT 'order_id,loaded_at', 2, (SELECT count(*) FROM (SELECT DISTINCT order_id, loaded_at FROM raw_orders)) / (SELECT count(*) FROM raw_orders)
  UNION ALL SELECT 'customer_id,order_ts', 2, (SELECT count(*) FROM (SELECT DISTINCT customer_id, order_ts FROM raw_orders)) / (SELECT count(*) FROM raw_orders)
  UNION ALL SELECT 'order_id,updated_at,loaded_at', 3, (SELECT count(*) FROM (SELECT DISTINCT order_id, updated_at, loaded_at FROM raw_orders)) / (SELECT count(*) FROM raw_orders))
SELECT candidate, column_count, distinct_share, distinct_share = 1 AS is_unique,
       CAST(row_number() OVER (ORDER BY distinct_share DESC, column_count, candidate) AS INTEGER) AS rank
FROM c
