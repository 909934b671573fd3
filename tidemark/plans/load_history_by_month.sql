-- Rows loaded per UTC calendar month and run type.
SELECT CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS load_month, run_type,
       count(*) AS rows, count(DISTINCT earning_id) AS distinct_keys,
       count(DISTINCT pay_month) AS pay_months
FROM earnings GROUP BY 1, 2
