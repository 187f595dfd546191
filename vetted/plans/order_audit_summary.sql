-- Violations per blocking audit of the current-orders model.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
)
SELECT audit, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
SELECT 'not_null_keys' AS audit, count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR order_ts IS NULL) AS violations FROM cur
UNION ALL SELECT 'quantity_range', count(*) FILTER (WHERE quantity < 1 OR quantity > 1000) FROM cur
UNION ALL SELECT 'refund_rule', count(*) FILTER (WHERE amount < 0 AND lower(trim(status)) <> 'returned') FROM cur
UNION ALL SELECT 'min_rows', CASE WHEN count(*) < 1 THEN 1 ELSE 0 END FROM cur
UNION ALL SELECT 'unique_order_id', count(*) FROM (SELECT order_id FROM cur WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
)
