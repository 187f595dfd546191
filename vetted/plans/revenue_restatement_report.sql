-- Revenue by the rows known at each month's close, and by all rows.
WITH months AS (SELECT DISTINCT date_trunc('month', order_ts) AS month FROM raw_orders),
closed AS (
  SELECT m.month, o.order_id, o.order_ts, o.amount
  FROM months m JOIN raw_orders o ON o.loaded_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, o.order_id
    ORDER BY updated_at DESC, loaded_at DESC, status NULLS FIRST, amount NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST, order_ts) = 1),
latest AS (
  SELECT date_trunc('month', order_ts) AS month, order_id, amount FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status NULLS FIRST, amount NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST, order_ts) = 1),
reported AS (SELECT month, order_id, amount FROM closed WHERE date_trunc('month', order_ts) = month)
SELECT CAST(coalesce(r.month, l.month) AS TIMESTAMP) AS month,
       CAST(coalesce(sum(r.amount), 0) AS DECIMAL(18,2)) AS reported_revenue,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(18,2)) AS current_revenue,
       CAST(coalesce(sum(l.amount), 0) - coalesce(sum(r.amount), 0) AS DECIMAL(18,2)) AS restated,
       count(*) FILTER (r.order_id IS NULL) AS late_orders,
       count(*) FILTER (r.order_id IS NOT NULL AND l.order_id IS NOT NULL
                        AND r.amount IS DISTINCT FROM l.amount) AS revised_orders
FROM reported r FULL JOIN latest l ON r.month = l.month AND r.order_id = l.order_id
GROUP BY 1
