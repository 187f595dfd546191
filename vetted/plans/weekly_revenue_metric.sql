-- Revenue and orders per Monday-based week of the order time and customer tier.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
)
SELECT CAST(date_trunc('week', o.order_ts) AS TIMESTAMP) AS week, lower(trim(c.customer_tier)) AS customer_tier,
       CAST(sum(o.amount) AS DECIMAL(18,2)) AS revenue, count(*) AS order_count
FROM cur o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
GROUP BY ALL
