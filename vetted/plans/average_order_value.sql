-- Mean order amount per month and channel over current orders.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
)
SELECT CAST(date_trunc('month', coalesce(order_date, CAST(order_ts AS DATE))) AS TIMESTAMP) AS month,
       lower(trim(channel)) AS channel, count(*) AS orders, count(amount) AS priced_orders,
       CAST(avg(amount) AS DOUBLE) AS avg_amount
FROM cur GROUP BY ALL
