-- Monthly revenue per region against the seeded targets, the last seed line winning.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
),
l AS (SELECT DISTINCT line_no, line FROM seed_lines WHERE file_name = 'region_targets.csv'),
body AS (SELECT line_no, string_split(line, ',') AS f FROM l WHERE line_no > 1 AND trim(line) <> ''),
ok AS (SELECT line_no, lower(trim(f[1])) AS region, CAST(f[2] AS DATE) AS month, CAST(f[3] AS DECIMAL(18,2)) AS target FROM body
       WHERE len(f) = 3 AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[2] AS DATE) IS NOT NULL
         AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]{1,2})?')),
t AS (SELECT region, month, target FROM ok QUALIFY row_number() OVER (PARTITION BY region, month ORDER BY line_no DESC) = 1),
r AS (SELECT lower(trim(c.region)) AS region, CAST(date_trunc('month', coalesce(o.order_date, CAST(o.order_ts AS DATE))) AS DATE) AS month,
             sum(o.amount) AS revenue
      FROM cur o JOIN raw_customers c ON o.customer_id = c.customer_id
      WHERE c.region IS NOT NULL GROUP BY ALL)
SELECT coalesce(r.region, t.region) AS region, coalesce(r.month, t.month) AS month,
       CAST(r.revenue AS DECIMAL(18,2)) AS revenue, t.target AS target_revenue,
       CAST(CASE WHEN t.target <> 0 AND r.revenue IS NOT NULL THEN
         sign(r.revenue * t.target) * ((abs(CAST(r.revenue * 100 AS HUGEINT)) * 20000 + abs(CAST(t.target * 100 AS HUGEINT)))
                                        // (2 * abs(CAST(t.target * 100 AS HUGEINT)))) / 10000.0 END AS DECIMAL(10,4)) AS attainment,
       CASE WHEN t.target <> 0 AND r.revenue IS NOT NULL THEN r.revenue >= t.target END AS met
FROM r FULL JOIN t ON r.region = t.region AND r.month = t.month
