-- Monthly change of recurring revenue per account channel, split by its cause.
WITH s AS (SELECT *, CAST(date_trunc('month', snapshot_ts) AS TIMESTAMP) AS month FROM subscriptions),
last AS (
  SELECT account_id, month, arr FROM s WHERE arr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, month
                             ORDER BY snapshot_ts DESC, seats DESC, arr DESC) = 1),
slots AS (SELECT account_id, month FROM last
          UNION SELECT account_id, month + INTERVAL 1 MONTH FROM last),
a AS (
  SELECT slots.account_id, slots.month, coalesce(o.arr, 0) AS opening, coalesce(c.arr, 0) AS closing
  FROM slots LEFT JOIN last c ON c.account_id = slots.account_id AND c.month = slots.month
  LEFT JOIN last o ON o.account_id = slots.account_id AND o.month + INTERVAL 1 MONTH = slots.month
  WHERE slots.month <= (SELECT max(month) FROM s)),
m AS (
  SELECT month, lower(trim(channel)) AS channel, sum(opening) AS opening_arr,
         sum(CASE WHEN opening = 0 THEN closing ELSE 0 END) AS new_arr,
         sum(CASE WHEN opening <> 0 AND closing > opening AND closing <> 0 THEN closing - opening ELSE 0 END) AS expansion_arr,
         sum(CASE WHEN opening <> 0 AND closing < opening AND closing <> 0 THEN closing - opening ELSE 0 END) AS contraction_arr,
         sum(CASE WHEN opening <> 0 AND closing = 0 THEN -opening ELSE 0 END) AS churned_arr,
         sum(closing) AS closing_arr
  FROM a LEFT JOIN accounts USING (account_id) GROUP BY ALL)
SELECT *, CASE WHEN opening_arr <> 0 THEN
         CAST(round(-churned_arr / opening_arr, 4) AS DECIMAL(10,4)) END AS churn_rate
FROM m
