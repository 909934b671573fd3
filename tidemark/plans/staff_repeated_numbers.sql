-- Staff numbers on two or more staff records.
SELECT staff_no, count(*) AS staff_rows, count(*) FILTER (WHERE active = 1) AS active_rows
FROM staff WHERE staff_no IS NOT NULL GROUP BY staff_no HAVING count(*) >= 2
