-- The order fact table of the star schema.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
)
SELECT order_id, customer_id, product_id,
       CAST(strftime(coalesce(order_date, CAST(order_ts AS DATE)), '%Y%m%d') AS INTEGER) AS date_key,
       lower(trim(channel)) AS channel, lower(trim(status)) AS status, quantity, amount
FROM cur
