-- Position, previous order time and running spend of each customer's orders.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
)
SELECT order_id, customer_id, order_ts,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       lag(order_ts) OVER w AS prev_order_ts,
       (epoch_us(order_ts) - epoch_us(lag(order_ts) OVER w)) / 86400000000.0 AS days_since_prev,
       CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_spend
FROM cur WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, order_id)
