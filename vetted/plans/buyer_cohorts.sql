-- Retention and revenue per buyer, by month of first order and months since.
WITH cur AS (
  SELECT customer_id, date_trunc('month', order_ts) AS month, amount FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, loaded_at DESC,
    status NULLS FIRST, amount NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
    order_date NULLS FIRST, order_ts NULLS FIRST) = 1
), firsts AS (
  SELECT customer_id, min(month) AS cohort_month FROM cur WHERE customer_id IS NOT NULL GROUP BY 1
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_buyers FROM firsts GROUP BY 1
), spent AS (
  SELECT cohort_month, month, count(DISTINCT customer_id) AS active_buyers, coalesce(sum(amount), 0) AS revenue
  FROM cur JOIN firsts USING (customer_id) GROUP BY 1, 2
), every AS (
  SELECT s.*, m.month, date_diff('month', cohort_month, m.month) AS month_number
  FROM sizes s, (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM spent) m
  WHERE m.month >= cohort_month
), filled AS (
  SELECT e.*, coalesce(active_buyers, 0) AS active_buyers, coalesce(revenue, 0) AS revenue,
    sum(coalesce(revenue, 0)) OVER (PARTITION BY cohort_month ORDER BY month_number) AS total
  FROM every e LEFT JOIN spent USING (cohort_month, month)
)
SELECT CAST(cohort_month AS TIMESTAMP) AS cohort_month, CAST(month_number AS INTEGER) AS month_number, cohort_buyers, active_buyers,
  round(active_buyers * 1.0::DECIMAL(20,10) / cohort_buyers, 4) AS retention, CAST(revenue AS DECIMAL(18,2)) AS revenue,
  CAST((2 * 100 * total + cohort_buyers * CASE WHEN total < 0 THEN -1 ELSE 1 END)::HUGEINT // (2 * cohort_buyers) AS DECIMAL(20,0)) / 100 AS lifetime_value
FROM filled
