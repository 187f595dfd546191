-- One calendar row per day from the first to the last order day.
WITH b AS (SELECT min(coalesce(order_date, CAST(order_ts AS DATE))) AS lo, max(coalesce(order_date, CAST(order_ts AS DATE))) AS hi FROM raw_orders),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter, CAST(month(day) AS INTEGER) AS month,
       CAST(dayofmonth(day) AS INTEGER) AS day_of_month, CAST(isodow(day) AS INTEGER) AS day_of_week,
       CAST(weekofyear(day) AS INTEGER) AS iso_week, CAST(date_trunc('week', day) AS DATE) AS week_start,
       CAST(date_trunc('month', day) AS DATE) AS month_start, isodow(day) >= 6 AS is_weekend
FROM d
