-- Accepted lines of the region targets seed: three fields, ISO month, decimal target.
WITH l AS (SELECT DISTINCT line_no, line FROM seed_lines WHERE file_name = 'region_targets.csv'),
body AS (SELECT line_no, string_split(line, ',') AS f FROM l WHERE line_no > 1 AND trim(line) <> ''),
ok AS (SELECT line_no, f[1] AS region, f[2] AS m, f[3] AS t FROM body
       WHERE len(f) = 3 AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[2] AS DATE) IS NOT NULL
         AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]{1,2})?'))
SELECT CAST(line_no AS INTEGER) AS line_no, region, CAST(m AS DATE) AS month, CAST(t AS DECIMAL(18,2)) AS target_revenue FROM ok
