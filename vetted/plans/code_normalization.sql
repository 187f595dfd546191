-- Each raw code value with its normalised form and row count.
SELECT 'raw_orders' AS table_name, 'status' AS column_name, status AS raw_value,
       nullif(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')), '') AS normalized_value, count(*) AS rows
FROM raw_orders GROUP BY status
UNION ALL
SELECT 'raw_orders' AS table_name, 'channel' AS column_name, channel AS raw_value,
       nullif(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), '') AS normalized_value, count(*) AS rows
FROM raw_orders GROUP BY channel
UNION ALL
SELECT 'raw_orders' AS table_name, 'currency' AS column_name, currency AS raw_value,
       nullif(lower(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS normalized_value, count(*) AS rows
FROM raw_orders GROUP BY currency
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_tier' AS column_name, customer_tier AS raw_value,
       nullif(lower(regexp_replace(customer_tier, '^\s+|\s+$', '', 'g')), '') AS normalized_value, count(*) AS rows
FROM raw_customers GROUP BY customer_tier
UNION ALL
SELECT 'raw_customers' AS table_name, 'region' AS column_name, region AS raw_value,
       nullif(lower(regexp_replace(region, '^\s+|\s+$', '', 'g')), '') AS normalized_value, count(*) AS rows
FROM raw_customers GROUP BY region
UNION ALL
SELECT 'accounts' AS table_name, 'status' AS column_name, status AS raw_value,
       nullif(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')), '') AS normalized_value, count(*) AS rows
FROM accounts GROUP BY status
UNION ALL
SELECT 'accounts' AS table_name, 'channel' AS column_name, channel AS raw_value,
       nullif(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), '') AS normalized_value, count(*) AS rows
FROM accounts GROUP BY channel
UNION ALL
SELECT 'subscriptions' AS table_name, 'plan_type' AS column_name, plan_type AS raw_value,
       nullif(lower(regexp_replace(plan_type, '^\s+|\s+$', '', 'g')), '') AS normalized_value, count(*) AS rows
FROM subscriptions GROUP BY plan_type
UNION ALL
SELECT 'installs' AS table_name, 'device_type' AS column_name, device_type AS raw_value,
       nullif(lower(regexp_replace(device_type, '^\s+|\s+$', '', 'g')), '') AS normalized_value, count(*) AS rows
FROM installs GROUP BY device_type
