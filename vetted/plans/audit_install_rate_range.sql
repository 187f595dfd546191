-- Install rows whose success rate is outside [0, 1].
SELECT device_id, release_version, install_ts, successful_installs, total_installs, rate
FROM (SELECT *, CASE WHEN total_installs <> 0 THEN successful_installs::DOUBLE / total_installs END AS rate
      FROM installs)
WHERE rate < 0 OR rate > 1
