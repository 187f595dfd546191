-- Raw order rows missing a customer, product or amount.
SELECT order_id, customer_id, product_id, amount, updated_at FROM raw_orders
WHERE customer_id IS NULL OR product_id IS NULL OR amount IS NULL
