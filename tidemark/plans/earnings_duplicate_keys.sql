-- Keys on two or more earnings rows, with their number of distinct rows.
SELECT earning_id, count(*) AS row_count,
       count(DISTINCT (staff_no, pay_month, run_type, item_code, item_desc, entry_kind, amount,
                       body_code, loaded_at)) AS distinct_rows
FROM earnings WHERE earning_id IS NOT NULL
GROUP BY earning_id HAVING count(*) >= 2
