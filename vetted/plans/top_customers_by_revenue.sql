-- The 20 customers with the highest revenue.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
),
s AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS orders FROM cur WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, customer_id, revenue, orders
FROM s WHERE revenue IS NOT NULL ORDER BY revenue DESC, customer_id LIMIT 20
