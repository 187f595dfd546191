-- Match rates, cardinality and inner-join size of three joins.
WITH oc_l AS (SELECT customer_id AS k, count(*) AS n FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY 1),
oc_r AS (SELECT customer_id AS k, count(*) AS n FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1),
op_l AS (SELECT product_id AS k, count(*) AS n FROM raw_orders WHERE product_id IS NOT NULL GROUP BY 1),
op_r AS (SELECT product_id AS k, count(*) AS n FROM raw_products WHERE product_id IS NOT NULL GROUP BY 1),
as_l AS (SELECT account_id AS k, count(*) AS n FROM accounts WHERE account_id IS NOT NULL GROUP BY 1),
as_r AS (SELECT account_id AS k, count(*) AS n FROM subscriptions WHERE account_id IS NOT NULL GROUP BY 1)
SELECT 'orders_customers' AS join_name, (SELECT count(*) FROM raw_orders) AS left_rows, (SELECT count(*) FROM raw_customers) AS right_rows,
  (SELECT coalesce(sum(l.n), 0) FROM oc_l l JOIN oc_r r USING (k))::BIGINT AS left_matched,
  (SELECT coalesce(sum(r.n), 0) FROM oc_l l JOIN oc_r r USING (k))::BIGINT AS right_matched,
  (SELECT coalesce(sum(l.n * r.n), 0) FROM oc_l l JOIN oc_r r USING (k))::BIGINT AS joined_rows,
  (SELECT coalesce(sum(l.n), 0) FROM oc_l l JOIN oc_r r USING (k)) / (SELECT count(*) FROM raw_orders) AS left_match_rate,
  (CASE WHEN (SELECT max(n) FROM oc_l) > 1 THEN 'many' ELSE 'one' END) || '-to-' || (CASE WHEN (SELECT max(n) FROM oc_r) > 1 THEN 'many' ELSE 'one' END) AS cardinality
UNION ALL
SELECT 'orders_products', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM raw_products),
  (SELECT coalesce(sum(l.n), 0) FROM op_l l JOIN op_r r USING (k))::BIGINT,
  (SELECT coalesce(sum(r.n), 0) FROM op_l l JOIN op_r r USING (k))::BIGINT,
  (SELECT coalesce(sum(l.n * r.n), 0) FROM op_l l JOIN op_r r USING (k))::BIGINT,
  (SELECT coalesce(sum(l.n), 0) FROM op_l l JOIN op_r r USING (k)) / (SELECT count(*) FROM raw_orders),
  (CASE WHEN (SELECT max(n) FROM op_l) > 1 THEN 'many' ELSE 'one' END) || '-to-' || (CASE WHEN (SELECT max(n) FROM op_r) > 1 THEN 'many' ELSE 'one' END)
UNION ALL
SELECT 'accounts_subscriptions', (SELECT count(*) FROM accounts), (SELECT count(*) FROM subscriptions),
  (SELECT coalesce(sum(l.n), 0) FROM as_l l JOIN as_r r USING (k))::BIGINT,
  (SELECT coalesce(sum(r.n), 0) FROM as_l l JOIN as_r r USING (k))::BIGINT,
  (SELECT coalesce(sum(l.n * r.n), 0) FROM as_l l JOIN as_r r USING (k))::BIGINT,
  (SELECT coalesce(sum(l.n), 0) FROM as_l l JOIN as_r r USING (k)) / (SELECT count(*) FROM accounts),
  (CASE WHEN (SELECT max(n) FROM as_l) > 1 THEN 'many' ELSE 'one' END) || '-to-' || (CASE WHEN (SELECT max(n) FROM as_r) > 1 THEN 'many' ELSE 'one' END)
