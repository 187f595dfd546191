-- Customers whose master tier or region differs from the latest change-feed state.
WITH feed AS (
  SELECT * FROM customer_updates
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, customer_tier NULLS FIRST, region NULLS FIRST) = 1),
j AS (SELECT lower(trim(m.customer_tier)) AS mt, lower(trim(m.region)) AS mr,
             lower(trim(f.customer_tier)) AS ft, lower(trim(f.region)) AS fr
      FROM raw_customers m JOIN feed f ON m.customer_id = f.customer_id)
SELECT 'customer_tier' AS attribute, count(*) AS compared, count(*) FILTER (WHERE mt IS DISTINCT FROM ft) AS inconsistent,
       inconsistent / NULLIF(compared, 0) AS inconsistent_share FROM j
UNION ALL
SELECT 'region', count(*), count(*) FILTER (WHERE mr IS DISTINCT FROM fr), count(*) FILTER (WHERE mr IS DISTINCT FROM fr) / NULLIF(count(*), 0) FROM j
