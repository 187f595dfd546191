-- Share of expected (region, day) slots with install data.
WITH regions(region) AS (VALUES ('north'), ('south'), ('east'), ('west'), ('central')),
present AS (SELECT DISTINCT lower(trim(region)) AS region, CAST(install_ts AS DATE) AS day FROM installs
            WHERE install_ts >= TIMESTAMP '2025-01-01' AND install_ts < TIMESTAMP '2026-07-01')
SELECT r.region, CAST(546 AS BIGINT) AS expected_days, count(p.day) AS covered_days, count(p.day) / 546 AS coverage
FROM regions r LEFT JOIN present p ON p.region = r.region GROUP BY r.region
