-- Earnings rows missing from the backup: a literal NOT IN on the key.
SELECT *
FROM earnings
WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)
