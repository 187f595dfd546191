-- Grain rows of daily sales that change when cancelled orders are left out.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
),
prod AS (SELECT CAST(coalesce(o.order_date, CAST(o.order_ts AS DATE)) AS TIMESTAMP) AS date,
                lower(trim(c.customer_tier)) AS customer_tier, lower(trim(c.region)) AS region,
                CAST(sum(o.amount) AS DECIMAL(18,2)) AS total_revenue, count(*) AS order_count
         FROM cur o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id GROUP BY ALL),
dev AS (SELECT CAST(coalesce(o.order_date, CAST(o.order_ts AS DATE)) AS TIMESTAMP) AS date,
               lower(trim(c.customer_tier)) AS customer_tier, lower(trim(c.region)) AS region,
               CAST(sum(o.amount) AS DECIMAL(18,2)) AS total_revenue, count(*) AS order_count
        FROM cur o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
        WHERE lower(trim(o.status)) IS DISTINCT FROM 'cancelled' GROUP BY ALL)
SELECT CASE WHEN p.date IS NULL AND p.order_count IS NULL THEN 'added' WHEN d.order_count IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(p.date, d.date) AS date, coalesce(p.customer_tier, d.customer_tier) AS customer_tier,
       coalesce(p.region, d.region) AS region, p.total_revenue AS prod_total_revenue, d.total_revenue AS dev_total_revenue,
       p.order_count AS prod_order_count, d.order_count AS dev_order_count
FROM prod p FULL JOIN dev d ON p.date IS NOT DISTINCT FROM d.date AND p.customer_tier IS NOT DISTINCT FROM d.customer_tier
                           AND p.region IS NOT DISTINCT FROM d.region
WHERE p.order_count IS NULL OR d.order_count IS NULL OR p.total_revenue IS DISTINCT FROM d.total_revenue
   OR p.order_count IS DISTINCT FROM d.order_count
