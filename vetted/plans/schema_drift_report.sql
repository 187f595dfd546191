-- Columns that changed between consecutive loads of an export.
WITH RECURSIVE ok AS (
  SELECT export_name, load_date, record FROM raw_exports
  WHERE json_valid(record) AND json_type(record) = 'OBJECT'),
loads AS (
  SELECT export_name, load_date, row_number() OVER (PARTITION BY export_name ORDER BY load_date) AS load
  FROM (SELECT DISTINCT export_name, load_date FROM ok)),
kinds AS (
  SELECT export_name, load_date, e.key AS column_name,
         list(DISTINCT CASE WHEN e.type IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN 'integer'
                            WHEN e.type = 'DOUBLE' THEN 'decimal' WHEN e.type = 'VARCHAR' THEN 'string'
                            ELSE lower(e.type) END) FILTER (e.type <> 'NULL') AS k
  FROM ok, json_each(ok.record) e GROUP BY ALL),
typed AS (
  SELECT export_name, load, column_name,
         CASE WHEN k IS NULL OR len(k) = 0 THEN NULL WHEN len(k) = 1 THEN k[1]
              WHEN len(list_filter(k, lambda x: x NOT IN ('integer', 'decimal'))) = 0 THEN 'decimal'
              ELSE 'string' END AS type
  FROM kinds JOIN loads USING (export_name, load_date)),
known AS (
  SELECT export_name, load, column_name, type FROM typed WHERE load = 1
  UNION ALL
  SELECT t.export_name, t.load, t.column_name, coalesce(t.type, b.type)
  FROM (SELECT DISTINCT export_name, load FROM known) step
  JOIN typed t ON t.export_name = step.export_name AND t.load = step.load + 1
  LEFT JOIN known b ON b.export_name = t.export_name AND b.load = t.load - 1 AND b.column_name = t.column_name)
SELECT export_name, loads.load_date, column_name,
       CASE WHEN o.load IS NULL THEN 'added' WHEN n.load IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
       o.type AS old_type, n.type AS new_type
FROM known n FULL JOIN (SELECT export_name, load + 1 AS load, column_name, type FROM known) o
  USING (export_name, load, column_name)
JOIN loads USING (export_name, load)
WHERE load > 1 AND (o.load IS NULL OR n.load IS NULL OR o.type <> n.type)
