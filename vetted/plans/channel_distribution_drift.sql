-- Month-over-month total variation distance of the order channel mix.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
),
per AS (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, lower(trim(channel)) AS channel, count(*) AS n FROM cur GROUP BY ALL),
tot AS (SELECT month, sum(n) AS orders FROM per GROUP BY month),
sh AS (SELECT per.month, channel, n / orders AS p FROM per JOIN tot USING (month)),
pairs AS (
  SELECT t.month, coalesce(a.p, 0) AS p, coalesce(b.p, 0) AS q
  FROM tot t
  JOIN (SELECT month, channel FROM sh UNION SELECT CAST(month + INTERVAL 1 MONTH AS DATE), channel FROM sh) k ON k.month = t.month
  LEFT JOIN sh a ON a.month = t.month AND a.channel IS NOT DISTINCT FROM k.channel
  LEFT JOIN sh b ON b.month = CAST(t.month - INTERVAL 1 MONTH AS DATE) AND b.channel IS NOT DISTINCT FROM k.channel)
SELECT t.month, CAST(t.orders AS BIGINT) AS orders,
       CASE WHEN EXISTS (SELECT 1 FROM tot x WHERE x.month = CAST(t.month - INTERVAL 1 MONTH AS DATE)) THEN d.tvd END AS tvd,
       CASE WHEN EXISTS (SELECT 1 FROM tot x WHERE x.month = CAST(t.month - INTERVAL 1 MONTH AS DATE)) THEN d.tvd > 0.1 END AS drifted
FROM tot t JOIN (SELECT month, sum(abs(p - q)) / 2 AS tvd FROM pairs GROUP BY month) d USING (month)
