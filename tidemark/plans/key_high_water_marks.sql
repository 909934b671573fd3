-- Highest key and row count of each table holding earnings keys.
SELECT 'earnings' AS table_name, max(earning_id) AS max_key, count(*) AS row_count FROM earnings
UNION ALL
SELECT 'earnings_backup', max(earning_id), count(*) FROM earnings_backup
UNION ALL
SELECT 'payroll_feed', max(earning_id), count(*) FROM payroll_feed
