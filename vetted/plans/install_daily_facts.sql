-- Installs at the grain of device, release and day.
WITH i AS (SELECT DISTINCT *, CAST(install_ts AS DATE) AS d FROM installs),
pick AS (
  SELECT device_id, release_version, d, lower(trim(device_type)) AS device_type, lower(trim(region)) AS region FROM i
  QUALIFY row_number() OVER (PARTITION BY device_id, release_version, d
                             ORDER BY install_ts DESC, lower(trim(device_type)) NULLS FIRST, lower(trim(region)) NULLS FIRST) = 1),
agg AS (
  SELECT device_id, release_version, d, CAST(sum(successful_installs) AS BIGINT) AS successful_installs,
         CAST(sum(total_installs) AS BIGINT) AS total_installs, count(*) AS installs
  FROM i GROUP BY ALL)
SELECT a.device_id, a.release_version, CAST(a.d AS TIMESTAMP) AS install_date, p.device_type, p.region,
       a.successful_installs, a.total_installs, a.installs
FROM agg a JOIN pick p USING (device_id, release_version, d)
