-- Highest key of each table beside the count of rows NOT IN the backup.
SELECT (SELECT max(earning_id) FROM earnings) AS live_max_key,
       (SELECT max(earning_id) FROM earnings_backup) AS backup_max_key,
       (SELECT count(*) FROM earnings
        WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)) AS missing_rows
