-- One-row summary of the termination sync.
WITH hr AS (
  SELECT staff_no, max(termination_date) AS new_date, count(*) AS hr_rows
  FROM hr_status WHERE staff_no IS NOT NULL GROUP BY staff_no
), m AS (
  SELECT s.*, hr.staff_no IS NOT NULL AND s.active = 1 AS matched, hr.new_date, hr.hr_rows
  FROM staff s LEFT JOIN hr ON s.staff_no = hr.staff_no
)
SELECT count(*) AS staff_rows,
       count(*) FILTER (WHERE active = 1) AS active_rows,
       count(*) FILTER (WHERE matched) AS matched_rows,
       count(*) FILTER (WHERE matched AND dismissal_date IS DISTINCT FROM new_date) AS changed_rows,
       count(*) FILTER (WHERE matched AND dismissal_date IS NULL AND new_date IS NOT NULL) AS set_rows,
       count(*) FILTER (WHERE matched AND dismissal_date <> new_date) AS overwritten_rows,
       count(*) FILTER (WHERE matched AND dismissal_date IS NOT NULL AND new_date IS NULL) AS cleared_rows,
       count(*) FILTER (WHERE matched AND hr_rows > 1) AS multi_match_rows
FROM m
