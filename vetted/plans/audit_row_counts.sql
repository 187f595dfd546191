-- Row count of each raw table; passes with at least one row.
SELECT 'raw_orders' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed FROM raw_orders
UNION ALL SELECT 'raw_customers' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed FROM raw_customers
UNION ALL SELECT 'customer_updates' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed FROM customer_updates
UNION ALL SELECT 'raw_products' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed FROM raw_products
UNION ALL SELECT 'accounts' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed FROM accounts
UNION ALL SELECT 'subscriptions' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed FROM subscriptions
UNION ALL SELECT 'installs' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed FROM installs
UNION ALL SELECT 'model_runs' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed FROM model_runs
UNION ALL SELECT 'score_bands' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed FROM score_bands
UNION ALL SELECT 'seed_lines' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed FROM seed_lines
