-- Active accounts at month end from each account's last snapshot of the month.
WITH s AS (SELECT DISTINCT * FROM subscriptions),
last AS (
  SELECT *, CAST(date_trunc('month', snapshot_ts) AS TIMESTAMP) AS month FROM s
  QUALIFY row_number() OVER (PARTITION BY account_id, date_trunc('month', snapshot_ts)
                             ORDER BY snapshot_ts DESC, seats DESC NULLS FIRST, arr DESC NULLS FIRST,
                                      lower(trim(status))) = 1)
SELECT month, count(*) FILTER (WHERE lower(trim(status)) = 'active') AS active_accounts,
       count(*) AS snapshot_accounts,
       CAST(round(CAST(count(*) FILTER (WHERE lower(trim(status)) = 'active') AS DECIMAL(38,10))
                  / count(*), 4) AS DECIMAL(10,4)) AS active_share
FROM last GROUP BY month
