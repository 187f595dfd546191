-- Repeated (customer_id, updated_at) pairs with the number of distinct full rows.
SELECT customer_id, updated_at, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT customer_id, customer_tier, region, email, is_active, updated_at, batch_date, count(*) AS n FROM customer_updates GROUP BY ALL)
GROUP BY customer_id, updated_at HAVING sum(n) > 1
