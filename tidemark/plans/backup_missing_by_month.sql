-- Rows NOT IN the backup, counted and summed per pay month.
SELECT pay_month, count(*) AS missing_rows, sum(amount) AS missing_amount
FROM earnings
WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)
GROUP BY pay_month
