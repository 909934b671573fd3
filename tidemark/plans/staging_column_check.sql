-- Position-by-position comparison of the text delivery with the staging layout.
WITH t AS (
  SELECT *, regexp_replace("EARNING_ID", '^\s+|\s+$', '', 'g') AS c1,
            regexp_replace("Staff_No", '^\s+|\s+$', '', 'g') AS c2,
            regexp_replace(pay_month, '^\s+|\s+$', '', 'g') AS c3,
            regexp_replace("RUN_TYPE", '^\s+|\s+$', '', 'g') AS c4,
            regexp_replace(amount, '^\s+|\s+$', '', 'g') AS c8,
            regexp_replace(extracted_at, '^\s+|\s+$', '', 'g') AS c10
  FROM payroll_extract_text
), bad AS (
  SELECT unnest([1, 2, 3, 4, 8, 10]) AS position, unnest([
    count(*) FILTER (WHERE c1 IS NOT NULL AND NOT (regexp_full_match(c1, '-?[0-9]+') AND TRY_CAST(c1 AS BIGINT) IS NOT NULL)),
    count(*) FILTER (WHERE c2 IS NOT NULL AND NOT (regexp_full_match(c2, '-?[0-9]+') AND TRY_CAST(c2 AS BIGINT) IS NOT NULL)),
    count(*) FILTER (WHERE c3 IS NOT NULL AND NOT (regexp_full_match(c3, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(c3 AS DATE) IS NOT NULL)),
    count(*) FILTER (WHERE c4 IS NOT NULL AND NOT (regexp_full_match(c4, '-?[0-9]+') AND TRY_CAST(c4 AS INTEGER) IS NOT NULL)),
    count(*) FILTER (WHERE c8 IS NOT NULL AND NOT (regexp_full_match(c8, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(c8 AS DECIMAL(18,2)) IS NOT NULL)),
    count(*) FILTER (WHERE c10 IS NOT NULL AND NOT (regexp_full_match(c10, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(c10 AS TIMESTAMP) IS NOT NULL))
  ]) AS n
  FROM t
), actual AS (
  SELECT ordinal_position AS position, column_name AS actual_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name = 'payroll_extract_text'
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
SELECT cmp.*,
       CASE cmp.status WHEN 'ok' THEN 0 WHEN 'type_mismatch' THEN bad.n END AS uncastable_rows,
       NOT (cmp.status = 'ok' OR (cmp.status = 'type_mismatch' AND bad.n = 0)) AS blocks
FROM cmp LEFT JOIN bad ON bad.position = cmp.position
