-- Current orders with the customer's attributes at the time of the order.
WITH cur AS (
  SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status NULLS FIRST, amount NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST, order_ts) = 1),
versions AS (
  SELECT * FROM customer_updates QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at
    ORDER BY customer_tier NULLS FIRST, region NULLS FIRST) = 1)
SELECT o.order_id, o.customer_id, o.order_ts, o.amount, lower(trim(v.customer_tier)) AS customer_tier,
       lower(trim(v.region)) AS region, v.updated_at AS customer_valid_from
FROM cur o ASOF LEFT JOIN versions v ON o.customer_id = v.customer_id AND o.order_ts >= v.updated_at
