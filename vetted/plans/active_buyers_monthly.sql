-- Exact distinct buyers per month and customer region.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
)
SELECT CAST(date_trunc('month', coalesce(o.order_date, CAST(o.order_ts AS DATE))) AS TIMESTAMP) AS month,
       lower(trim(c.region)) AS region, count(DISTINCT o.customer_id) AS buyers
FROM cur o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
WHERE o.customer_id IS NOT NULL
GROUP BY ALL
