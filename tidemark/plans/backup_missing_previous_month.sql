-- Rows NOT IN the backup from the month before the close (the feed's latest pay month).
SELECT *
FROM earnings
WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)
  AND pay_month = (SELECT CAST(max(pay_month) - INTERVAL 1 MONTH AS DATE) FROM payroll_feed)
