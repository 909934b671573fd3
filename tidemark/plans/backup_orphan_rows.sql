-- Backup rows whose key no earnings row has.
SELECT b.*
FROM earnings_backup b
WHERE b.earning_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM earnings e WHERE e.earning_id = b.earning_id)
