-- Monthly revenue of active, gold or platinum customers.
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
       CAST(sum(o.amount) AS DECIMAL(18,2)) AS revenue, count(*) AS orders
FROM cur o JOIN raw_customers c ON o.customer_id = c.customer_id
WHERE c.is_active AND lower(trim(c.customer_tier)) IN ('gold', 'platinum')
GROUP BY ALL
