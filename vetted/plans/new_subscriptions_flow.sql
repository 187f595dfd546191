-- New and cancelled subscriptions per month and plan.
WITH firsts AS (
  SELECT account_id,
         arg_min(lower(trim(plan_type)), (snapshot_ts, lower(trim(plan_type)))) AS plan_type,
         CAST(date_trunc('month', min(start_date)) AS TIMESTAMP) AS start_month,
         CAST(date_trunc('month', min(snapshot_ts) FILTER (WHERE lower(trim(status)) = 'cancelled')) AS TIMESTAMP) AS cancel_month
  FROM subscriptions GROUP BY account_id),
ev AS (SELECT start_month AS month, plan_type, 1 AS n, 0 AS c FROM firsts
       UNION ALL SELECT cancel_month, plan_type, 0, 1 FROM firsts WHERE cancel_month IS NOT NULL)
SELECT month, plan_type, CAST(sum(n) AS BIGINT) AS new_accounts, CAST(sum(c) AS BIGINT) AS cancelled_accounts
FROM ev WHERE month IS NOT NULL GROUP BY ALL
