-- Daily sales over every stored row against daily sales over current orders, as multisets.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
),
agg_cur AS (SELECT CAST(coalesce(o.order_date, CAST(o.order_ts AS DATE)) AS TIMESTAMP) AS date,
                   lower(trim(c.customer_tier)) AS customer_tier, lower(trim(c.region)) AS region,
                   CAST(sum(o.amount) AS DECIMAL(18,2)) AS total_revenue, count(*) AS order_count
            FROM cur o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id GROUP BY ALL),
agg_all AS (SELECT CAST(coalesce(o.order_date, CAST(o.order_ts AS DATE)) AS TIMESTAMP) AS date,
                   lower(trim(c.customer_tier)) AS customer_tier, lower(trim(c.region)) AS region,
                   CAST(sum(o.amount) AS DECIMAL(18,2)) AS total_revenue, count(*) AS order_count
            FROM raw_orders o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id GROUP BY ALL),
e AS (SELECT date, customer_tier, region, total_revenue, order_count, count(*) AS n FROM agg_cur GROUP BY ALL),
a AS (SELECT date, customer_tier, region, total_revenue, order_count, count(*) AS n FROM agg_all GROUP BY ALL),
j AS (SELECT coalesce(a.date, e.date) AS date, coalesce(a.customer_tier, e.customer_tier) AS customer_tier,
             coalesce(a.region, e.region) AS region, coalesce(a.total_revenue, e.total_revenue) AS total_revenue,
             coalesce(a.order_count, e.order_count) AS order_count, coalesce(a.n, 0) - coalesce(e.n, 0) AS d
      FROM a FULL JOIN e ON a.date IS NOT DISTINCT FROM e.date AND a.customer_tier IS NOT DISTINCT FROM e.customer_tier
        AND a.region IS NOT DISTINCT FROM e.region AND a.total_revenue IS NOT DISTINCT FROM e.total_revenue
        AND a.order_count IS NOT DISTINCT FROM e.order_count)
SELECT CASE WHEN d > 0 THEN 'extra' ELSE 'missing' END AS kind, date, customer_tier, region, total_revenue, order_count,
       CAST(abs(d) AS BIGINT) AS copies
FROM j WHERE d <> 0
