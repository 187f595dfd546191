-- Install success rate per device type, region and release as a ratio of sums.
WITH i AS (SELECT DISTINCT * FROM installs),
g AS (SELECT lower(trim(device_type)) AS device_type, lower(trim(region)) AS region, release_version,
             CAST(coalesce(sum(successful_installs), 0) AS BIGINT) AS successful,
             CAST(coalesce(sum(total_installs), 0) AS BIGINT) AS attempted
      FROM i GROUP BY ALL)
SELECT *, CAST(CASE WHEN attempted <> 0 THEN
         sign(successful * attempted) * ((abs(successful) * 20000 + abs(attempted)) // (2 * abs(attempted))) / 10000.0 END
       AS DECIMAL(10,4)) AS success_rate
FROM g
