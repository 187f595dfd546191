-- Daily order facts per channel over the full history.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
)
SELECT coalesce(order_date, CAST(order_ts AS DATE)) AS fact_date, lower(trim(channel)) AS channel,
       count(*) AS orders, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM cur GROUP BY ALL
