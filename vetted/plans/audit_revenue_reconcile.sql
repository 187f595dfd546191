-- Dates where daily sales revenue and the upserted current orders disagree.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY CAST(loaded_at AS DATE) DESC, updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
),
latest AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1),
m AS (SELECT CAST(coalesce(order_date, CAST(order_ts AS DATE)) AS TIMESTAMP) AS date, sum(amount) AS r FROM latest GROUP BY 1),
s AS (SELECT CAST(coalesce(order_date, CAST(order_ts AS DATE)) AS TIMESTAMP) AS date, sum(amount) AS r FROM cur GROUP BY 1)
SELECT coalesce(m.date, s.date) AS date, CAST(m.r AS DECIMAL(18,2)) AS model_revenue, CAST(s.r AS DECIMAL(18,2)) AS source_revenue,
       CAST(m.r - s.r AS DECIMAL(18,2)) AS difference
FROM m FULL JOIN s ON m.date = s.date
WHERE m.r IS NULL OR s.r IS NULL OR abs(m.r - s.r) > 0.01
