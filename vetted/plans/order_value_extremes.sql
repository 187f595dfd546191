-- Smallest and largest order amount per product category.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
)
SELECT lower(trim(p.category)) AS category, min(o.amount) AS min_amount,
       max(o.amount) AS max_amount, count(*) AS orders
FROM cur o LEFT JOIN raw_products p ON o.product_id = p.product_id
GROUP BY ALL
