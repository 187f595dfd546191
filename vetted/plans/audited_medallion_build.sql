-- Rows and violations per layer of both products; a layer behind a blocked one is skipped.
WITH o AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, loaded_at DESC,
                             status NULLS FIRST, amount NULLS FIRST, customer_id NULLS FIRST,
                             product_id NULLS FIRST, order_date NULLS FIRST, order_ts) = 1),
gold AS (
  SELECT DISTINCT CAST(order_ts AS DATE) AS date, lower(trim(customer_tier)) AS tier, lower(trim(region)) AS region
  FROM o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id),
i AS (SELECT DISTINCT * FROM installs),
rates AS (
  SELECT coalesce(sum(successful_installs), 0) > coalesce(sum(total_installs), 0) AS bad
  FROM i GROUP BY lower(trim(device_type)), lower(trim(region)), release_version),
counts AS (
  SELECT 'sales' AS product, 'raw' AS layer, 1 AS n, count(*) AS r,
         count(*) FILTER (order_id IS NULL OR order_ts IS NULL) AS v FROM raw_orders
  UNION ALL SELECT 'sales', 'staging', 2, count(*), 0 FROM o
  UNION ALL SELECT 'sales', 'analytics', 3, count(*), 0 FROM gold
  UNION ALL SELECT 'installs', 'raw', 1, count(*),
         count(*) FILTER (device_id IS NULL OR install_ts IS NULL) FROM installs
  UNION ALL SELECT 'installs', 'staging', 2, count(*),
         count(*) FILTER (successful_installs > total_installs) FROM i
  UNION ALL SELECT 'installs', 'analytics', 3, count(*), count(*) FILTER (bad) FROM rates),
seen AS (
  SELECT *, CASE WHEN r = 0 THEN 1 ELSE v END AS found FROM counts),
earlier AS (
  SELECT *, coalesce(sum(found) OVER (PARTITION BY product ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING
                                      AND 1 PRECEDING), 0) > 0 AS skip FROM seen)
SELECT product, layer,
       CASE WHEN skip THEN 'skipped' WHEN found > 0 THEN 'blocked' ELSE 'passed' END AS status,
       CASE WHEN NOT skip THEN r END AS table_rows, CASE WHEN NOT skip THEN found END AS violations
FROM earlier
