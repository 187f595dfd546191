-- Daily purchases over all events.
SELECT CAST(date_trunc('day', ts) AS TIMESTAMP) AS day,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(*) AS events,
       CAST((count(*) FILTER (WHERE event_type = 'purchase') * 20000 + count(*)) // (2 * count(*)) / 10000.0 AS DECIMAL(10,4)) AS purchase_rate,
       sum(value) FILTER (WHERE event_type = 'purchase') AS purchase_value
FROM events GROUP BY 1
