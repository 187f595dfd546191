-- The highest-revenue channel of each customer region.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
),
per AS (
  SELECT lower(trim(c.region)) AS region, lower(trim(o.channel)) AS channel, sum(o.amount) AS revenue
  FROM cur o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id GROUP BY ALL),
ranked AS (
  SELECT region, channel, revenue, row_number() OVER (
    PARTITION BY region ORDER BY (channel IS NULL OR revenue IS NULL), revenue DESC, channel) AS rn
  FROM per)
SELECT region,
       CASE WHEN channel IS NOT NULL AND revenue IS NOT NULL THEN channel END AS top_channel,
       CASE WHEN channel IS NOT NULL AND revenue IS NOT NULL THEN CAST(revenue AS DECIMAL(18,2)) END AS top_revenue
FROM ranked WHERE rn = 1
