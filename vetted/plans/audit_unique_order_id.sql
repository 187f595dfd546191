-- order_id values held by more than one row.
SELECT order_id, count(*) AS rows, count(DISTINCT updated_at) AS versions
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
