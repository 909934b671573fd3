-- Earnings as stored, in its declared column order.
SELECT earning_id, staff_no, pay_month, run_type, item_code, item_desc, entry_kind, amount,
       body_code, loaded_at
FROM earnings
