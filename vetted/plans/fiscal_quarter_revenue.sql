-- Revenue by fiscal quarter of a fiscal year starting 1 February.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
),
d AS (SELECT coalesce(order_date, CAST(order_ts AS DATE)) AS day, amount FROM cur)
SELECT CAST(year(day + INTERVAL 11 MONTH) AS INTEGER) AS fiscal_year,
       CAST(((month(day) + 10) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter,
       CAST(date_trunc('month', day) - to_months(((month(day) + 10) % 12) % 3) AS DATE) AS quarter_start,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS orders
FROM d GROUP BY ALL
