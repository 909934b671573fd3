-- Position-by-position comparison of the typed extract with the staging layout.
WITH actual AS (
  SELECT ordinal_position AS position, column_name AS actual_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
              WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name = 'payroll_feed'
), cmp AS (
  SELECT coalesce(e.position, a.position) AS position, e.column_name AS expected_name,
         a.actual_name, e.type_name AS expected_type, a.actual_type,
         CASE WHEN a.position IS NULL THEN 'missing'
              WHEN e.position IS NULL THEN 'extra'
              WHEN lower(a.actual_name) <> lower(e.column_name) THEN 'name_mismatch'
              WHEN a.actual_type <> e.type_name THEN 'type_mismatch'
              ELSE 'ok' END AS status
  FROM staging_layout e FULL JOIN actual a ON a.position = e.position
)
SELECT *, CASE WHEN status = 'ok' THEN 0 END AS uncastable_rows, status <> 'ok' AS blocks FROM cmp
