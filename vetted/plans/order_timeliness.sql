-- Age of the newest order per channel against a 24-hour limit.
SELECT channel, newest_order_ts,
       (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(newest_order_ts)) / 3600000000.0 AS age_hours,
       age_hours > 24 AS stale
FROM (SELECT lower(trim(channel)) AS channel, max(order_ts) AS newest_order_ts FROM raw_orders GROUP BY 1)
