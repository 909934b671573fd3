-- What loading runs 0, 2 and 1 in order would add, per public body and run type.
WITH f AS (
  SELECT DISTINCT * FROM payroll_feed WHERE pay_month = (SELECT max(pay_month) FROM payroll_feed)
), fresh AS (
  SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM earnings e WHERE e.earning_id = f.earning_id)
), r0 AS (SELECT * FROM fresh WHERE run_type = 0
), r2 AS (SELECT * FROM fresh WHERE run_type = 2
           AND NOT EXISTS (SELECT 1 FROM r0 WHERE r0.earning_id = fresh.earning_id)
), r1 AS (SELECT * FROM fresh WHERE run_type = 1
           AND NOT EXISTS (SELECT 1 FROM r0 WHERE r0.earning_id = fresh.earning_id)
           AND NOT EXISTS (SELECT 1 FROM r2 WHERE r2.earning_id = fresh.earning_id)
), loads AS (SELECT * FROM r0 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r1)
SELECT l.body_code, l.run_type, b.body_name, count(*) AS rows, sum(l.amount) AS amount
FROM loads l LEFT JOIN public_bodies b ON b.body_code = l.body_code
GROUP BY l.body_code, l.run_type, b.body_name
