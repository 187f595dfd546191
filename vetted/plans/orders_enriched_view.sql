-- Current orders with cleaned codes, customer tier, region and product category.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
)
SELECT o.order_id, o.customer_id, o.product_id,
       CAST(coalesce(o.order_date, CAST(o.order_ts AS DATE)) AS TIMESTAMP) AS order_date,
       o.order_ts, lower(trim(o.status)) AS status, lower(trim(o.channel)) AS channel,
       lower(trim(o.currency)) AS currency, o.quantity, o.amount,
       lower(trim(c.customer_tier)) AS customer_tier, lower(trim(c.region)) AS region,
       lower(trim(p.category)) AS category
FROM cur o
LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
LEFT JOIN raw_products p ON o.product_id = p.product_id
