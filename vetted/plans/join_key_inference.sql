-- Same-named integer or text columns of two raw tables, with value containment.
WITH c AS (
SELECT 'accounts' AS left_table, 'account_id' AS left_column, 'subscriptions' AS right_table, 'account_id' AS right_column,
  (SELECT count(DISTINCT account_id) FROM accounts) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT account_id FROM accounts WHERE account_id IN (SELECT account_id FROM subscriptions WHERE account_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM subscriptions WHERE account_id IS NOT NULL GROUP BY account_id)) AS right_unique
UNION ALL
SELECT 'subscriptions' AS left_table, 'account_id' AS left_column, 'accounts' AS right_table, 'account_id' AS right_column,
  (SELECT count(DISTINCT account_id) FROM subscriptions) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT account_id FROM subscriptions WHERE account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id)) AS right_unique
UNION ALL
SELECT 'raw_orders' AS left_table, 'channel' AS left_column, 'accounts' AS right_table, 'channel' AS right_column,
  (SELECT count(DISTINCT channel) FROM raw_orders) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT channel FROM raw_orders WHERE channel IN (SELECT channel FROM accounts WHERE channel IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM accounts WHERE channel IS NOT NULL GROUP BY channel)) AS right_unique
UNION ALL
SELECT 'accounts' AS left_table, 'channel' AS left_column, 'raw_orders' AS right_table, 'channel' AS right_column,
  (SELECT count(DISTINCT channel) FROM accounts) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT channel FROM accounts WHERE channel IN (SELECT channel FROM raw_orders WHERE channel IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_orders WHERE channel IS NOT NULL GROUP BY channel)) AS right_unique
UNION ALL
SELECT 'raw_orders' AS left_table, 'customer_id' AS left_column, 'raw_customers' AS right_table, 'customer_id' AS right_column,
  (SELECT count(DISTINCT customer_id) FROM raw_orders) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_orders WHERE customer_id IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS right_unique
UNION ALL
SELECT 'raw_orders' AS left_table, 'customer_id' AS left_column, 'customer_updates' AS right_table, 'customer_id' AS right_column,
  (SELECT count(DISTINCT customer_id) FROM raw_orders) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_orders WHERE customer_id IN (SELECT customer_id FROM customer_updates WHERE customer_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM customer_updates WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS right_unique
UNION ALL
SELECT 'raw_orders' AS left_table, 'customer_id' AS left_column, 'accounts' AS right_table, 'customer_id' AS right_column,
  (SELECT count(DISTINCT customer_id) FROM raw_orders) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_orders WHERE customer_id IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM accounts WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS right_unique
UNION ALL
SELECT 'raw_customers' AS left_table, 'customer_id' AS left_column, 'raw_orders' AS right_table, 'customer_id' AS right_column,
  (SELECT count(DISTINCT customer_id) FROM raw_customers) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IN (SELECT customer_id FROM raw_orders WHERE customer_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS right_unique
UNION ALL
SELECT 'raw_customers' AS left_table, 'customer_id' AS left_column, 'customer_updates' AS right_table, 'customer_id' AS right_column,
  (SELECT count(DISTINCT customer_id) FROM raw_customers) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IN (SELECT customer_id FROM customer_updates WHERE customer_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM customer_updates WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS right_unique
UNION ALL
SELECT 'raw_customers' AS left_table, 'customer_id' AS left_column, 'accounts' AS right_table, 'customer_id' AS right_column,
  (SELECT count(DISTINCT customer_id) FROM raw_customers) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM accounts WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS right_unique
UNION ALL
SELECT 'customer_updates' AS left_table, 'customer_id' AS left_column, 'raw_orders' AS right_table, 'customer_id' AS right_column,
  (SELECT count(DISTINCT customer_id) FROM customer_updates) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customer_updates WHERE customer_id IN (SELECT customer_id FROM raw_orders WHERE customer_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS right_unique
UNION ALL
SELECT 'customer_updates' AS left_table, 'customer_id' AS left_column, 'raw_customers' AS right_table, 'customer_id' AS right_column,
  (SELECT count(DISTINCT customer_id) FROM customer_updates) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customer_updates WHERE customer_id IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS right_unique
UNION ALL
SELECT 'customer_updates' AS left_table, 'customer_id' AS left_column, 'accounts' AS right_table, 'customer_id' AS right_column,
  (SELECT count(DISTINCT customer_id) FROM customer_updates) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customer_updates WHERE customer_id IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM accounts WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS right_unique
UNION ALL
SELECT 'accounts' AS left_table, 'customer_id' AS left_column, 'raw_orders' AS right_table, 'customer_id' AS right_column,
  (SELECT count(DISTINCT customer_id) FROM accounts) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM accounts WHERE customer_id IN (SELECT customer_id FROM raw_orders WHERE customer_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS right_unique
UNION ALL
SELECT 'accounts' AS left_table, 'customer_id' AS left_column, 'raw_customers' AS right_table, 'customer_id' AS right_column,
  (SELECT count(DISTINCT customer_id) FROM accounts) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM accounts WHERE customer_id IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS right_unique
UNION ALL
SELECT 'accounts' AS left_table, 'customer_id' AS left_column, 'customer_updates' AS right_table, 'customer_id' AS right_column,
  (SELECT count(DISTINCT customer_id) FROM accounts) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM accounts WHERE customer_id IN (SELECT customer_id FROM customer_updates WHERE customer_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM customer_updates WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS right_unique
UNION ALL
SELECT 'raw_customers' AS left_table, 'customer_tier' AS left_column, 'customer_updates' AS right_table, 'customer_tier' AS right_column,
  (SELECT count(DISTINCT customer_tier) FROM raw_customers) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_tier FROM raw_customers WHERE customer_tier IN (SELECT customer_tier FROM customer_updates WHERE customer_tier IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM customer_updates WHERE customer_tier IS NOT NULL GROUP BY customer_tier)) AS right_unique
UNION ALL
SELECT 'customer_updates' AS left_table, 'customer_tier' AS left_column, 'raw_customers' AS right_table, 'customer_tier' AS right_column,
  (SELECT count(DISTINCT customer_tier) FROM customer_updates) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_tier FROM customer_updates WHERE customer_tier IN (SELECT customer_tier FROM raw_customers WHERE customer_tier IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_customers WHERE customer_tier IS NOT NULL GROUP BY customer_tier)) AS right_unique
UNION ALL
SELECT 'raw_customers' AS left_table, 'email' AS left_column, 'customer_updates' AS right_table, 'email' AS right_column,
  (SELECT count(DISTINCT email) FROM raw_customers) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT email FROM raw_customers WHERE email IN (SELECT email FROM customer_updates WHERE email IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM customer_updates WHERE email IS NOT NULL GROUP BY email)) AS right_unique
UNION ALL
SELECT 'customer_updates' AS left_table, 'email' AS left_column, 'raw_customers' AS right_table, 'email' AS right_column,
  (SELECT count(DISTINCT email) FROM customer_updates) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT email FROM customer_updates WHERE email IN (SELECT email FROM raw_customers WHERE email IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_customers WHERE email IS NOT NULL GROUP BY email)) AS right_unique
UNION ALL
SELECT 'raw_orders' AS left_table, 'product_id' AS left_column, 'raw_products' AS right_table, 'product_id' AS right_column,
  (SELECT count(DISTINCT product_id) FROM raw_orders) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT product_id FROM raw_orders WHERE product_id IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id)) AS right_unique
UNION ALL
SELECT 'raw_products' AS left_table, 'product_id' AS left_column, 'raw_orders' AS right_table, 'product_id' AS right_column,
  (SELECT count(DISTINCT product_id) FROM raw_products) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT product_id FROM raw_products WHERE product_id IN (SELECT product_id FROM raw_orders WHERE product_id IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_orders WHERE product_id IS NOT NULL GROUP BY product_id)) AS right_unique
UNION ALL
SELECT 'raw_customers' AS left_table, 'region' AS left_column, 'customer_updates' AS right_table, 'region' AS right_column,
  (SELECT count(DISTINCT region) FROM raw_customers) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT region FROM raw_customers WHERE region IN (SELECT region FROM customer_updates WHERE region IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM customer_updates WHERE region IS NOT NULL GROUP BY region)) AS right_unique
UNION ALL
SELECT 'raw_customers' AS left_table, 'region' AS left_column, 'installs' AS right_table, 'region' AS right_column,
  (SELECT count(DISTINCT region) FROM raw_customers) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT region FROM raw_customers WHERE region IN (SELECT region FROM installs WHERE region IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM installs WHERE region IS NOT NULL GROUP BY region)) AS right_unique
UNION ALL
SELECT 'customer_updates' AS left_table, 'region' AS left_column, 'raw_customers' AS right_table, 'region' AS right_column,
  (SELECT count(DISTINCT region) FROM customer_updates) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT region FROM customer_updates WHERE region IN (SELECT region FROM raw_customers WHERE region IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_customers WHERE region IS NOT NULL GROUP BY region)) AS right_unique
UNION ALL
SELECT 'customer_updates' AS left_table, 'region' AS left_column, 'installs' AS right_table, 'region' AS right_column,
  (SELECT count(DISTINCT region) FROM customer_updates) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT region FROM customer_updates WHERE region IN (SELECT region FROM installs WHERE region IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM installs WHERE region IS NOT NULL GROUP BY region)) AS right_unique
UNION ALL
SELECT 'installs' AS left_table, 'region' AS left_column, 'raw_customers' AS right_table, 'region' AS right_column,
  (SELECT count(DISTINCT region) FROM installs) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT region FROM installs WHERE region IN (SELECT region FROM raw_customers WHERE region IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_customers WHERE region IS NOT NULL GROUP BY region)) AS right_unique
UNION ALL
SELECT 'installs' AS left_table, 'region' AS left_column, 'customer_updates' AS right_table, 'region' AS right_column,
  (SELECT count(DISTINCT region) FROM installs) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT region FROM installs WHERE region IN (SELECT region FROM customer_updates WHERE region IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM customer_updates WHERE region IS NOT NULL GROUP BY region)) AS right_unique
UNION ALL
SELECT 'raw_orders' AS left_table, 'status' AS left_column, 'accounts' AS right_table, 'status' AS right_column,
  (SELECT count(DISTINCT status) FROM raw_orders) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT status FROM raw_orders WHERE status IN (SELECT status FROM accounts WHERE status IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM accounts WHERE status IS NOT NULL GROUP BY status)) AS right_unique
UNION ALL
SELECT 'raw_orders' AS left_table, 'status' AS left_column, 'subscriptions' AS right_table, 'status' AS right_column,
  (SELECT count(DISTINCT status) FROM raw_orders) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT status FROM raw_orders WHERE status IN (SELECT status FROM subscriptions WHERE status IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM subscriptions WHERE status IS NOT NULL GROUP BY status)) AS right_unique
UNION ALL
SELECT 'raw_orders' AS left_table, 'status' AS left_column, 'model_runs' AS right_table, 'status' AS right_column,
  (SELECT count(DISTINCT status) FROM raw_orders) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT status FROM raw_orders WHERE status IN (SELECT status FROM model_runs WHERE status IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM model_runs WHERE status IS NOT NULL GROUP BY status)) AS right_unique
UNION ALL
SELECT 'accounts' AS left_table, 'status' AS left_column, 'raw_orders' AS right_table, 'status' AS right_column,
  (SELECT count(DISTINCT status) FROM accounts) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT status FROM accounts WHERE status IN (SELECT status FROM raw_orders WHERE status IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_orders WHERE status IS NOT NULL GROUP BY status)) AS right_unique
UNION ALL
SELECT 'accounts' AS left_table, 'status' AS left_column, 'subscriptions' AS right_table, 'status' AS right_column,
  (SELECT count(DISTINCT status) FROM accounts) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT status FROM accounts WHERE status IN (SELECT status FROM subscriptions WHERE status IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM subscriptions WHERE status IS NOT NULL GROUP BY status)) AS right_unique
UNION ALL
SELECT 'accounts' AS left_table, 'status' AS left_column, 'model_runs' AS right_table, 'status' AS right_column,
  (SELECT count(DISTINCT status) FROM accounts) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT status FROM accounts WHERE status IN (SELECT status FROM model_runs WHERE status IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM model_runs WHERE status IS NOT NULL GROUP BY status)) AS right_unique
UNION ALL
SELECT 'subscriptions' AS left_table, 'status' AS left_column, 'raw_orders' AS right_table, 'status' AS right_column,
  (SELECT count(DISTINCT status) FROM subscriptions) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT status FROM subscriptions WHERE status IN (SELECT status FROM raw_orders WHERE status IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_orders WHERE status IS NOT NULL GROUP BY status)) AS right_unique
UNION ALL
SELECT 'subscriptions' AS left_table, 'status' AS left_column, 'accounts' AS right_table, 'status' AS right_column,
  (SELECT count(DISTINCT status) FROM subscriptions) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT status FROM subscriptions WHERE status IN (SELECT status FROM accounts WHERE status IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM accounts WHERE status IS NOT NULL GROUP BY status)) AS right_unique
UNION ALL
SELECT 'subscriptions' AS left_table, 'status' AS left_column, 'model_runs' AS right_table, 'status' AS right_column,
  (SELECT count(DISTINCT status) FROM subscriptions) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT status FROM subscriptions WHERE status IN (SELECT status FROM model_runs WHERE status IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM model_runs WHERE status IS NOT NULL GROUP BY status)) AS right_unique
UNION ALL
SELECT 'model_runs' AS left_table, 'status' AS left_column, 'raw_orders' AS right_table, 'status' AS right_column,
  (SELECT count(DISTINCT status) FROM model_runs) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT status FROM model_runs WHERE status IN (SELECT status FROM raw_orders WHERE status IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM raw_orders WHERE status IS NOT NULL GROUP BY status)) AS right_unique
UNION ALL
SELECT 'model_runs' AS left_table, 'status' AS left_column, 'accounts' AS right_table, 'status' AS right_column,
  (SELECT count(DISTINCT status) FROM model_runs) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT status FROM model_runs WHERE status IN (SELECT status FROM accounts WHERE status IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM accounts WHERE status IS NOT NULL GROUP BY status)) AS right_unique
UNION ALL
SELECT 'model_runs' AS left_table, 'status' AS left_column, 'subscriptions' AS right_table, 'status' AS right_column,
  (SELECT count(DISTINCT status) FROM model_runs) AS left_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT status FROM model_runs WHERE status IN (SELECT status FROM subscriptions WHERE status IS NOT NULL))) AS contained,
  (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM subscriptions WHERE status IS NOT NULL GROUP BY status)) AS right_unique)
SELECT left_table, left_column, right_table, right_column, left_distinct, contained,
       contained / NULLIF(left_distinct, 0) AS containment,
       coalesce(contained / NULLIF(left_distinct, 0) >= 0.9, false) AND right_unique AS proposed
FROM c
