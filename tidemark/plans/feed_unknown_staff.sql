-- Closing-month rows whose staff number is NULL or unknown to staff.
SELECT f.* FROM payroll_feed f
WHERE f.pay_month = (SELECT max(pay_month) FROM payroll_feed)
  AND f.run_type IN (0, 1, 2)
  AND (f.staff_no IS NULL OR NOT EXISTS (SELECT 1 FROM staff s WHERE s.staff_no = f.staff_no))
