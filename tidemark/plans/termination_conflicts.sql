-- Matched staff numbers whose HR rows hold more than one distinct date (NULL counted once).
SELECT h.staff_no, count(*) AS hr_rows,
       count(DISTINCT h.termination_date) + max(CASE WHEN h.termination_date IS NULL THEN 1 ELSE 0 END)
         AS distinct_dates,
       bool_or(h.termination_date IS NULL) AS has_null,
       min(h.termination_date) AS min_date, max(h.termination_date) AS max_date
FROM hr_status h
WHERE h.staff_no IN (SELECT staff_no FROM staff WHERE active = 1)
GROUP BY h.staff_no
HAVING count(DISTINCT h.termination_date) + max(CASE WHEN h.termination_date IS NULL THEN 1 ELSE 0 END) > 1
