-- HR staff numbers held by no staff record.
SELECT h.staff_no, count(*) AS hr_rows, max(h.termination_date) AS latest_termination_date
FROM hr_status h
WHERE h.staff_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.staff_no = h.staff_no)
GROUP BY h.staff_no
