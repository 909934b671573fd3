-- Staff records by active flag and presence of a dismissal date.
SELECT active, dismissal_date IS NOT NULL AS has_dismissal_date,
       count(*) AS staff_rows, count(DISTINCT staff_no) AS staff_numbers
FROM staff GROUP BY 1, 2
