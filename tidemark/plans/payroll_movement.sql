-- Each body's monthly run against the month before, the closing month as if its run were imported.
WITH new AS (
  SELECT DISTINCT * FROM payroll_feed f
  WHERE run_type = 0 AND pay_month = (SELECT max(pay_month) FROM payroll_feed)
    AND NOT EXISTS (SELECT 1 FROM earnings e WHERE e.earning_id = f.earning_id)
), e AS (
  SELECT * FROM earnings WHERE run_type = 0 UNION SELECT * FROM new
), m AS (
  SELECT body_code, CAST(date_trunc('month', pay_month) AS DATE) AS month, staff_no,
         coalesce(sum(CASE entry_kind WHEN 'C' THEN amount WHEN 'D' THEN -amount END), 0) AS net
  FROM e GROUP BY ALL
), months AS (
  SELECT b.body_code, CAST(r.month AS DATE) AS month
  FROM (SELECT DISTINCT body_code FROM m) b,
       (SELECT unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS month) r
), now AS (
  SELECT m.body_code, m.month, count(m.staff_no) AS paid_staff,
         count(CASE WHEN p.staff_no IS NULL THEN m.staff_no END) AS joined,
         sum(m.net) AS net, coalesce(sum(m.net - p.net), 0) AS same_staff_change
  FROM m LEFT JOIN m p ON p.body_code = m.body_code AND p.staff_no = m.staff_no AND p.month = m.month - INTERVAL 1 MONTH
  GROUP BY ALL
), gone AS (
  SELECT p.body_code, CAST(p.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS left_staff
  FROM m p LEFT JOIN m ON p.body_code = m.body_code AND p.staff_no = m.staff_no AND p.month = m.month - INTERVAL 1 MONTH
  WHERE p.staff_no IS NOT NULL AND m.staff_no IS NULL GROUP BY ALL
)
SELECT months.body_code, months.month, coalesce(paid_staff, 0) AS paid_staff, coalesce(joined, 0) AS joined,
       coalesce(left_staff, 0) AS left_staff, coalesce(net, 0) AS net, coalesce(same_staff_change, 0) AS same_staff_change
FROM months LEFT JOIN now ON now.body_code = months.body_code AND now.month = months.month
LEFT JOIN gone ON gone.body_code = months.body_code AND gone.month = months.month
