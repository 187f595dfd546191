-- Days whose revenue is more than 3 deviations from the previous 28 days.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
),
daily AS (SELECT coalesce(order_date, CAST(order_ts AS DATE)) AS day, sum(amount) AS revenue FROM cur GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
s AS (SELECT d.day, coalesce(r.revenue, 0)::DOUBLE AS revenue FROM days d LEFT JOIN daily r USING (day)),
w AS (SELECT day, revenue,
             count(revenue) OVER win AS n, avg(revenue) OVER win AS m, stddev_samp(revenue) OVER win AS sd
      FROM s WINDOW win AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, revenue, CASE WHEN n >= 2 THEN m END AS prev_mean, CASE WHEN n >= 2 THEN sd END AS prev_std,
       CASE WHEN n >= 2 AND sd <> 0 THEN (revenue - m) / sd END AS z_score,
       coalesce(abs(CASE WHEN n >= 2 AND sd <> 0 THEN (revenue - m) / sd END) > 3, false) AS flagged
FROM w
