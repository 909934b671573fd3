-- Text delivery rows with a value that does not convert, and the staging names of those columns.
WITH t AS (
  SELECT "EARNING_ID" AS raw_id,
         regexp_replace("EARNING_ID", '^\s+|\s+$', '', 'g') AS c1,
         regexp_replace("Staff_No", '^\s+|\s+$', '', 'g') AS c2,
         regexp_replace(pay_month, '^\s+|\s+$', '', 'g') AS c3,
         regexp_replace("RUN_TYPE", '^\s+|\s+$', '', 'g') AS c4,
         regexp_replace(amount, '^\s+|\s+$', '', 'g') AS c8,
         regexp_replace(extracted_at, '^\s+|\s+$', '', 'g') AS c10
  FROM payroll_extract_text
), f AS (
  SELECT raw_id, list_filter([
    CASE WHEN c1 IS NOT NULL AND NOT (regexp_full_match(c1, '-?[0-9]+') AND TRY_CAST(c1 AS BIGINT) IS NOT NULL) THEN 'earning_id' END,
    CASE WHEN c2 IS NOT NULL AND NOT (regexp_full_match(c2, '-?[0-9]+') AND TRY_CAST(c2 AS BIGINT) IS NOT NULL) THEN 'staff_no' END,
    CASE WHEN c3 IS NOT NULL AND NOT (regexp_full_match(c3, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(c3 AS DATE) IS NOT NULL) THEN 'pay_month' END,
    CASE WHEN c4 IS NOT NULL AND NOT (regexp_full_match(c4, '-?[0-9]+') AND TRY_CAST(c4 AS INTEGER) IS NOT NULL) THEN 'run_type' END,
    CASE WHEN c8 IS NOT NULL AND NOT (regexp_full_match(c8, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(c8 AS DECIMAL(18,2)) IS NOT NULL) THEN 'amount' END,
    CASE WHEN c10 IS NOT NULL AND NOT (regexp_full_match(c10, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(c10 AS TIMESTAMP) IS NOT NULL) THEN 'extracted_at' END
  ], lambda x: x IS NOT NULL) AS bad_columns
  FROM t
)
SELECT raw_id AS earning_id_text, bad_columns FROM f WHERE len(bad_columns) > 0
