-- Per run type: rows offered, repeats, already loaded, to load; each run counted alone.
WITH f AS (
  SELECT * FROM payroll_feed
  WHERE pay_month = (SELECT max(pay_month) FROM payroll_feed) AND run_type IN (0, 1, 2)
), d AS (SELECT DISTINCT * FROM f),
rt AS (SELECT unnest([0, 1, 2]) AS run_type)
SELECT rt.run_type,
  (SELECT count(*) FROM f WHERE f.run_type = rt.run_type) AS feed_rows,
  (SELECT count(*) FROM f WHERE f.run_type = rt.run_type)
    - (SELECT count(*) FROM d WHERE d.run_type = rt.run_type) AS repeated_rows,
  (SELECT count(*) FROM d WHERE d.run_type = rt.run_type
     AND EXISTS (SELECT 1 FROM earnings e WHERE e.earning_id = d.earning_id)) AS loaded_rows,
  (SELECT count(*) FROM d WHERE d.run_type = rt.run_type
     AND NOT EXISTS (SELECT 1 FROM earnings e WHERE e.earning_id = d.earning_id)) AS to_load
FROM rt
