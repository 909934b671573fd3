-- One row per staff number of HR status with its greatest termination date.
SELECT staff_no, max(termination_date) AS termination_date, count(*) AS hr_rows
FROM hr_status WHERE staff_no IS NOT NULL GROUP BY staff_no
