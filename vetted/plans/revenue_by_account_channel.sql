-- Revenue by the buyer's account channels, each order once per channel.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
),
bridge AS (SELECT DISTINCT customer_id, lower(trim(channel)) AS channel FROM accounts WHERE customer_id IS NOT NULL)
SELECT b.channel, CAST(sum(o.amount) AS DECIMAL(18,2)) AS revenue, count(*) AS orders
FROM cur o LEFT JOIN bridge b ON o.customer_id = b.customer_id
GROUP BY ALL
