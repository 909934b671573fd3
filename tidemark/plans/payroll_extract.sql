-- The monthly run (type 0) of the month being closed (the extract's latest pay month).
SELECT * FROM payroll_feed
WHERE pay_month = (SELECT max(pay_month) FROM payroll_feed) AND run_type = 0
