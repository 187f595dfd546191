-- One version per order and update time, up to the next one.
WITH versions AS (
  SELECT order_id, status, amount, updated_at FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY order_id, updated_at
    ORDER BY loaded_at DESC, status NULLS FIRST, amount NULLS FIRST) = 1)
SELECT order_id, status, amount, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to
FROM versions
