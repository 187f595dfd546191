-- Current orders whose customer or product has no master row.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
)
SELECT 'customer' AS relationship, count(*) AS checked,
       count(*) FILTER (WHERE c.customer_id IS NULL) AS orphans,
       count(DISTINCT CASE WHEN c.customer_id IS NULL THEN o.customer_id END) AS orphan_keys
FROM cur o LEFT JOIN (SELECT DISTINCT customer_id FROM raw_customers) c ON o.customer_id = c.customer_id
WHERE o.customer_id IS NOT NULL
UNION ALL
SELECT 'product', count(*), count(*) FILTER (WHERE p.product_id IS NULL),
       count(DISTINCT CASE WHEN p.product_id IS NULL THEN o.product_id END)
FROM cur o LEFT JOIN (SELECT DISTINCT product_id FROM raw_products) p ON o.product_id = p.product_id
WHERE o.product_id IS NOT NULL
