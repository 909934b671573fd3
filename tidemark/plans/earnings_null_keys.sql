-- Earnings rows without a key.
SELECT * FROM earnings WHERE earning_id IS NULL
