-- Matched staff rows with their dismissal date before and after the sync.
WITH hr AS (
  SELECT staff_no, max(termination_date) AS new_date, count(*) AS hr_rows
  FROM hr_status WHERE staff_no IS NOT NULL GROUP BY staff_no
)
SELECT s.staff_id, s.staff_no, s.dismissal_date AS old_date, hr.new_date,
       CASE WHEN s.dismissal_date IS NULL AND hr.new_date IS NOT NULL THEN 'set'
            WHEN s.dismissal_date IS NOT NULL AND hr.new_date IS NULL THEN 'clear'
            WHEN s.dismissal_date <> hr.new_date THEN 'overwrite'
            ELSE 'same' END AS change,
       hr.hr_rows
FROM staff s JOIN hr ON s.staff_no = hr.staff_no
WHERE s.active = 1
