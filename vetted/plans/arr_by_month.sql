-- ARR at month end per plan type from each account's last snapshot of the month.
WITH s AS (SELECT DISTINCT * FROM subscriptions),
last AS (
  SELECT *, CAST(date_trunc('month', snapshot_ts) AS TIMESTAMP) AS month FROM s
  QUALIFY row_number() OVER (PARTITION BY account_id, date_trunc('month', snapshot_ts)
                             ORDER BY snapshot_ts DESC, seats DESC NULLS FIRST, arr DESC NULLS FIRST,
                                      plan_type, status, start_date) = 1)
SELECT month, lower(trim(plan_type)) AS plan_type, CAST(sum(arr) AS DECIMAL(18,2)) AS total_arr,
       count(*) AS accounts
FROM last GROUP BY ALL
