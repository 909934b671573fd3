-- Active staff with no HR status row.
SELECT s.staff_id, s.staff_no, s.dismissal_date
FROM staff s
WHERE s.active = 1
  AND NOT EXISTS (SELECT 1 FROM hr_status h WHERE h.staff_no = s.staff_no)
