-- Credits per body, status on record at the month's end, and month, with the sum of twelve months.
WITH pay AS (
  SELECT e.*, (
    SELECT h.status_code FROM hr_status h
    WHERE h.staff_no = e.staff_no AND h.recorded_at < CAST(date_trunc('month', e.pay_month) + INTERVAL 1 MONTH AS TIMESTAMPTZ)
    ORDER BY h.recorded_at DESC, h.status_code LIMIT 1
  ) AS status_code
  FROM (SELECT DISTINCT * FROM earnings) e
), months AS (
  SELECT CAST(unnest(generate_series((SELECT min(pay_month) FROM pay), (SELECT max(pay_month) FROM pay), INTERVAL 1 MONTH)) AS DATE) AS month
), filled AS (
  SELECT g.body_code, g.status_code, months.month,
         coalesce(sum(p.amount) FILTER (p.entry_kind = 'C'), 0) AS spent
  FROM (SELECT DISTINCT body_code, status_code FROM pay) g CROSS JOIN months
  LEFT JOIN pay p ON p.body_code = g.body_code AND p.status_code IS NOT DISTINCT FROM g.status_code AND p.pay_month = months.month
  GROUP BY ALL
)
SELECT *, sum(spent) OVER (PARTITION BY body_code, status_code ORDER BY month ROWS 11 PRECEDING) AS spent_12_months
FROM filled
