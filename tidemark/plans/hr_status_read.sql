-- The HR status export as stored.
SELECT staff_no, status_code, termination_date, reason, recorded_at FROM hr_status
