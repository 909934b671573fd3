-- The extract per pay month and run type, with keys already in earnings.
SELECT pay_month, run_type, count(*) AS rows, count(DISTINCT earning_id) AS distinct_keys,
       count(DISTINCT CASE WHEN earning_id IN (SELECT earning_id FROM earnings) THEN earning_id END)
         AS loaded_keys,
       sum(amount) AS total_amount
FROM payroll_feed GROUP BY pay_month, run_type
