-- Extract rows sent more than once.
SELECT earning_id, staff_no, pay_month, run_type, item_code, item_desc, entry_kind, amount,
       body_code, extracted_at, count(*) AS copies
FROM payroll_feed GROUP BY ALL HAVING count(*) >= 2
