-- Pay of the closing month, its imports included, against the lower median of the months before.
WITH closing AS (SELECT max(pay_month) AS month FROM payroll_feed), new AS (
  SELECT DISTINCT * FROM payroll_feed f
  WHERE run_type IN (0, 1, 2) AND pay_month = (SELECT month FROM closing)
    AND NOT EXISTS (SELECT 1 FROM earnings e WHERE e.earning_id = f.earning_id)
  QUALIFY rank() OVER (PARTITION BY earning_id ORDER BY CASE run_type WHEN 0 THEN 0 WHEN 2 THEN 1 ELSE 2 END) = 1
), monthly AS (
  SELECT staff_no, body_code, item_code, pay_month, sum(amount) AS pay
  FROM (SELECT * FROM earnings UNION SELECT * FROM new)
  WHERE staff_no IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL
), past AS (
  SELECT staff_no, body_code, item_code, pay, count(*) OVER who AS past_months,
         row_number() OVER (PARTITION BY staff_no, body_code, item_code ORDER BY pay) AS place
  FROM monthly WHERE pay_month < (SELECT month FROM closing)
  WINDOW who AS (PARTITION BY staff_no, body_code, item_code)
)
SELECT staff_no, body_code, item_code, m.pay AS amount, past.pay AS usual_amount, past_months
FROM monthly m JOIN past USING (staff_no, body_code, item_code)
WHERE m.pay_month = (SELECT month FROM closing) AND place = (past_months + 1) // 2
  AND past.pay > 0 AND (m.pay > 3 * past.pay OR 3 * m.pay < past.pay)
