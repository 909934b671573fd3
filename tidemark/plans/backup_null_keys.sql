-- Backup rows without a key.
SELECT * FROM earnings_backup WHERE earning_id IS NULL
