-- Spend quintile of each customer, 1 holding the top spenders.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
),
s AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS spend FROM cur WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, spend, CAST(ntile(5) OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS spend_quintile
FROM s WHERE spend IS NOT NULL
