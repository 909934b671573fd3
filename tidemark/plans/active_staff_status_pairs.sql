-- Active staff joined to HR status on staff number.
SELECT s.staff_id, s.staff_no, s.dismissal_date, h.status_code, h.termination_date, h.recorded_at
FROM staff s JOIN hr_status h ON s.staff_no = h.staff_no
WHERE s.active = 1
