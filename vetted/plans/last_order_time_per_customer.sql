-- First and latest order time per customer.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
)
SELECT customer_id, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts, count(*) AS orders
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
