-- Spend band of each customer: the matching band with the largest lo, then smallest id.
WITH cur AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, loaded_at DESC, status ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
             order_ts NULLS FIRST, channel NULLS FIRST, currency NULLS FIRST,
             quantity NULLS FIRST, notes NULLS FIRST) = 1
),
s AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS spend FROM cur WHERE customer_id IS NOT NULL GROUP BY 1),
m AS (SELECT s.customer_id, s.spend, b.band_id, b.band_name,
             row_number() OVER (PARTITION BY s.customer_id ORDER BY b.lo DESC NULLS LAST, b.band_id NULLS LAST) AS rn
      FROM s LEFT JOIN score_bands b ON b.lo <= s.spend AND (b.hi IS NULL OR s.spend < b.hi))
SELECT customer_id, spend, band_id, band_name FROM m WHERE rn = 1
