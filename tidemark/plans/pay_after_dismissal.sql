-- Staff numbers whose every record has ended, and their pay of later months.
WITH hr AS (
  SELECT staff_no, max(termination_date) AS new_date FROM hr_status WHERE staff_no IS NOT NULL GROUP BY staff_no
), after_sync AS (
  SELECT s.staff_no, CASE WHEN s.active = 1 AND hr.staff_no IS NOT NULL THEN hr.new_date ELSE s.dismissal_date END AS ended
  FROM staff s LEFT JOIN hr ON s.staff_no = hr.staff_no
), gone AS (
  SELECT staff_no, max(ended) AS dismissed_on FROM after_sync WHERE staff_no IS NOT NULL
  GROUP BY staff_no HAVING count(*) = count(ended)
), e AS (SELECT DISTINCT * FROM earnings)
SELECT e.staff_no, dismissed_on, min(pay_month) AS first_month, max(pay_month) AS last_month,
       count(DISTINCT pay_month) AS months, count(*) AS items,
       coalesce(sum(CASE WHEN entry_kind = 'C' THEN amount END), 0) AS credits
FROM e JOIN gone ON e.staff_no = gone.staff_no
WHERE date_trunc('month', pay_month) > date_trunc('month', dismissed_on)
GROUP BY e.staff_no, dismissed_on
