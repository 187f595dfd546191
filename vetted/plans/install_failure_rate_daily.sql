-- Daily install failure rate per device type.
WITH i AS (SELECT DISTINCT * FROM installs WHERE successful_installs IS NOT NULL AND total_installs IS NOT NULL),
g AS (SELECT CAST(CAST(install_ts AS DATE) AS TIMESTAMP) AS day, lower(trim(device_type)) AS device_type,
             CAST(sum(total_installs - successful_installs) AS BIGINT) AS failed,
             CAST(sum(total_installs) AS BIGINT) AS attempted
      FROM i GROUP BY ALL)
SELECT *, CAST(CASE WHEN attempted <> 0 THEN
         sign(failed * attempted) * ((abs(failed) * 20000 + abs(attempted)) // (2 * abs(attempted))) / 10000.0 END
       AS DECIMAL(10,4)) AS failure_rate
FROM g
