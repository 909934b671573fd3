-- Rows NOT IN the backup whose key is at or below the backup's highest key.
SELECT *
FROM earnings
WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)
  AND earning_id <= (SELECT max(earning_id) FROM earnings_backup)
