-- Revenue of orders placed while one of the customer's accounts was active, and of all others.
WITH cur AS (
  SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status NULLS FIRST, amount NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST, order_ts) = 1),
states AS (
  SELECT account_id, snapshot_ts, lower(trim(status)) = 'active' AS active FROM subscriptions
  QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_ts
    ORDER BY seats DESC NULLS FIRST, arr DESC NULLS FIRST, status) = 1),
spans AS (
  SELECT a.customer_id, s.snapshot_ts AS lo, lead(s.snapshot_ts) OVER (PARTITION BY s.account_id ORDER BY s.snapshot_ts) AS hi,
         s.active
  FROM states s JOIN accounts a USING (account_id)),
marked AS (
  SELECT o.*, EXISTS (SELECT 1 FROM spans p WHERE p.customer_id = o.customer_id AND p.active
                      AND p.lo <= o.order_ts AND (p.hi IS NULL OR o.order_ts < p.hi)) AS subscribed
  FROM cur o)
SELECT CAST(date_trunc('month', order_ts) AS TIMESTAMP) AS month, subscribed,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue, count(*) AS orders,
       count(DISTINCT customer_id) AS buyers
FROM marked GROUP BY ALL
