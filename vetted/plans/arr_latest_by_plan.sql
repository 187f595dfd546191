-- ARR per plan type in the last month with snapshots, from each account's last snapshot of it.
WITH s AS (SELECT DISTINCT * FROM subscriptions),
lastm AS (SELECT max(date_trunc('month', snapshot_ts)) AS m FROM s),
last AS (
  SELECT s.* FROM s, lastm WHERE date_trunc('month', s.snapshot_ts) = lastm.m
  QUALIFY row_number() OVER (PARTITION BY account_id
                             ORDER BY snapshot_ts DESC, seats DESC NULLS FIRST, arr DESC NULLS FIRST,
                                      plan_type, status, start_date) = 1)
SELECT lower(trim(plan_type)) AS plan_type, CAST(sum(arr) AS DECIMAL(18,2)) AS total_arr, count(*) AS accounts
FROM last GROUP BY 1
