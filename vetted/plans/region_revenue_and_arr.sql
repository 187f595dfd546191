-- Order revenue and recurring revenue per month and customer region, each complete on its own.
WITH cur AS (
  SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status NULLS FIRST, amount NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST, order_ts) = 1),
sold AS (
  SELECT date_trunc('month', o.order_ts) AS month, lower(trim(c.region)) AS region, sum(o.amount) AS revenue
  FROM cur o LEFT JOIN raw_customers c USING (customer_id) GROUP BY ALL),
last AS (
  SELECT date_trunc('month', snapshot_ts) AS month, account_id, arr FROM subscriptions
  QUALIFY row_number() OVER (PARTITION BY account_id, date_trunc('month', snapshot_ts)
    ORDER BY snapshot_ts DESC, seats DESC NULLS FIRST, arr DESC NULLS FIRST) = 1),
held AS (
  SELECT l.month, lower(trim(c.region)) AS region, sum(l.arr) AS total_arr
  FROM last l LEFT JOIN accounts a USING (account_id) LEFT JOIN raw_customers c USING (customer_id) GROUP BY ALL)
SELECT CAST(coalesce(s.month, h.month) AS TIMESTAMP) AS month, coalesce(s.region, h.region) AS region,
       CAST(s.revenue AS DECIMAL(18,2)) AS revenue, CAST(h.total_arr AS DECIMAL(18,2)) AS total_arr
FROM sold s FULL JOIN held h ON s.month = h.month AND s.region IS NOT DISTINCT FROM h.region
