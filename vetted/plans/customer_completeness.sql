-- Missing (NULL or blank text) values per column of raw_customers.
SELECT column_name, rows, missing, missing::DOUBLE / rows AS missing_share FROM (
  SELECT 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS missing FROM raw_customers
  UNION ALL SELECT 'customer_name', count(*), count(*) FILTER (WHERE customer_name IS NULL OR regexp_replace(customer_name, '^\s+|\s+$', '', 'g') = '') FROM raw_customers
  UNION ALL SELECT 'email', count(*), count(*) FILTER (WHERE email IS NULL OR regexp_replace(email, '^\s+|\s+$', '', 'g') = '') FROM raw_customers
  UNION ALL SELECT 'customer_tier', count(*), count(*) FILTER (WHERE customer_tier IS NULL OR regexp_replace(customer_tier, '^\s+|\s+$', '', 'g') = '') FROM raw_customers
  UNION ALL SELECT 'region', count(*), count(*) FILTER (WHERE region IS NULL OR regexp_replace(region, '^\s+|\s+$', '', 'g') = '') FROM raw_customers
  UNION ALL SELECT 'country', count(*), count(*) FILTER (WHERE country IS NULL OR regexp_replace(country, '^\s+|\s+$', '', 'g') = '') FROM raw_customers
  UNION ALL SELECT 'signup_date', count(*), count(*) - count(signup_date) FROM raw_customers
  UNION ALL SELECT 'is_active', count(*), count(*) - count(is_active) FROM raw_customers
  UNION ALL SELECT 'updated_at', count(*), count(*) - count(updated_at) FROM raw_customers)
