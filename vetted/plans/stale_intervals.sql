-- Daily intervals of order models whose orders arrived after the last successful build.
WITH built AS (
  SELECT model_name, interval_start, max(coalesce(started_at, scheduled_at)) AS built_at FROM model_runs
  WHERE lower(trim(status)) = 'success'
    AND regexp_matches(model_name, '^[^.]*\.(daily_sales|orders_enriched|order_facts|tier_revenue)')
  GROUP BY ALL
)
SELECT model_name, interval_start, built_at, count(*) AS late_rows, count(DISTINCT order_id) AS late_orders,
  max(loaded_at) AS last_arrival
FROM built JOIN (SELECT DISTINCT * FROM raw_orders) r ON CAST(order_ts AS DATE) = interval_start AND loaded_at > built_at
GROUP BY ALL
