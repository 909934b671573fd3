-- Earnings rows occurring more than once.
SELECT earning_id, staff_no, pay_month, run_type, item_code, item_desc, entry_kind, amount,
       body_code, loaded_at, count(*) AS copies
FROM earnings
GROUP BY ALL HAVING count(*) >= 2
