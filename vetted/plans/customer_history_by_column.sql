-- Versions of (tier, region) opened only when a tracked value changes.
WITH f AS (
  SELECT customer_id, customer_tier, region, updated_at FROM customer_updates
  QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY customer_tier NULLS FIRST, region NULLS FIRST) = 1),
l AS (SELECT *, lag(customer_tier) OVER w AS pt, lag(region) OVER w AS pr, row_number() OVER w AS rn
      FROM f WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)),
o AS (SELECT * FROM l WHERE rn = 1 OR customer_tier IS DISTINCT FROM pt OR region IS DISTINCT FROM pr)
SELECT customer_id, customer_tier, region, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
FROM o
