-- Share of orders priced within 10% of the product's list price, per category.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
)
SELECT lower(trim(p.category)) AS category, count(*) AS checked,
       count(*) FILTER (WHERE abs(o.amount - p.list_price * o.quantity) <= 0.1 * p.list_price * o.quantity) AS accurate,
       accurate / checked AS accuracy_share
FROM cur o JOIN raw_products p ON o.product_id = p.product_id
WHERE p.list_price IS NOT NULL AND o.quantity > 0 AND o.amount IS NOT NULL
GROUP BY 1
