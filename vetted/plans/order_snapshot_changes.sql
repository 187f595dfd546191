-- Orders that are new or changed between two snapshots, with the columns that differ.
WITH o AS (
  SELECT * FROM raw_orders WHERE loaded_at < TIMESTAMP '2026-06-01'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, loaded_at DESC, status NULLS FIRST, amount NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST, order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST, quantity NULLS FIRST, notes NULLS FIRST) = 1
), n AS (
  SELECT * FROM raw_orders WHERE loaded_at < TIMESTAMP '2026-07-01'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, loaded_at DESC, status NULLS FIRST, amount NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST, order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST, quantity NULLS FIRST, notes NULLS FIRST) = 1
), both_ AS (
  SELECT CASE WHEN o.order_id IS NULL THEN 'new' ELSE 'changed' END AS change,
    CASE WHEN o.order_id IS NOT NULL THEN concat_ws(',', CASE WHEN n.order_id IS DISTINCT FROM o.order_id THEN 'order_id' END,
    CASE WHEN n.customer_id IS DISTINCT FROM o.customer_id THEN 'customer_id' END,
    CASE WHEN n.product_id IS DISTINCT FROM o.product_id THEN 'product_id' END,
    CASE WHEN n.order_date IS DISTINCT FROM o.order_date THEN 'order_date' END,
    CASE WHEN n.order_ts IS DISTINCT FROM o.order_ts THEN 'order_ts' END,
    CASE WHEN n.status IS DISTINCT FROM o.status THEN 'status' END,
    CASE WHEN n.channel IS DISTINCT FROM o.channel THEN 'channel' END,
    CASE WHEN n.currency IS DISTINCT FROM o.currency THEN 'currency' END,
    CASE WHEN n.quantity IS DISTINCT FROM o.quantity THEN 'quantity' END,
    CASE WHEN n.amount IS DISTINCT FROM o.amount THEN 'amount' END,
    CASE WHEN n.notes IS DISTINCT FROM o.notes THEN 'notes' END,
    CASE WHEN n.updated_at IS DISTINCT FROM o.updated_at THEN 'updated_at' END,
    CASE WHEN n.loaded_at IS DISTINCT FROM o.loaded_at THEN 'loaded_at' END) END AS changed_columns, n.*
  FROM n LEFT JOIN o ON n.order_id = o.order_id
)
SELECT * FROM both_ WHERE change = 'new' OR changed_columns <> ''
