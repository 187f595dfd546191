-- Quarterly revenue, orders and buyers of active customers' online orders in 2025 H2.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
)
SELECT CAST(date_trunc('quarter', o.order_ts) AS TIMESTAMP) AS quarter,
       lower(trim(c.region)) AS region, lower(trim(c.customer_tier)) AS customer_tier,
       CAST(sum(o.amount) AS DECIMAL(18,2)) AS revenue, count(*) AS order_count,
       count(DISTINCT o.customer_id) AS buyers
FROM cur o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
WHERE c.is_active AND lower(trim(o.channel)) = 'online'
  AND o.order_ts >= TIMESTAMP '2025-07-01' AND o.order_ts < TIMESTAMP '2026-01-01'
GROUP BY ALL
