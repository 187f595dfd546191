-- Sessions of a device's installs: a row more than seven days after the one before opens a new one.
WITH i AS (SELECT DISTINCT * FROM installs),
marked AS (
  SELECT *, install_ts - lag(install_ts) OVER w <= INTERVAL 7 DAY AS goes_on
  FROM i WINDOW w AS (PARTITION BY device_id ORDER BY install_ts)),
numbered AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END)
    OVER (PARTITION BY device_id ORDER BY install_ts ROWS UNBOUNDED PRECEDING) AS session
  FROM marked),
sums AS (
  SELECT device_id, min(install_ts) AS session_start, max(install_ts) AS session_end,
         count(*) AS installs, count(DISTINCT release_version) AS releases,
         CAST(coalesce(sum(total_installs), 0) AS BIGINT) AS attempted,
         CAST(coalesce(sum(successful_installs), 0) AS BIGINT) AS successful
  FROM numbered GROUP BY device_id, session)
SELECT *, CASE WHEN attempted <> 0 THEN
         CAST(round(CAST(successful AS DECIMAL(18,0)) / attempted, 4) AS DECIMAL(10,4)) END AS success_rate
FROM sums
