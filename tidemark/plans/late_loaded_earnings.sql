-- Rows loaded two or more months after their pay month, in UTC.
SELECT * FROM earnings
WHERE timezone('UTC', loaded_at) >= date_trunc('month', pay_month) + INTERVAL 2 MONTH
