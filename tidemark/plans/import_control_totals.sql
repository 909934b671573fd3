-- Per run type of the closing month: distinct extract rows and amount beside earnings.
WITH m AS (SELECT max(pay_month) AS pm FROM payroll_feed),
d AS (SELECT DISTINCT * FROM payroll_feed WHERE pay_month = (SELECT pm FROM m)),
rt AS (SELECT unnest([0, 1, 2]) AS run_type)
SELECT rt.run_type,
  (SELECT count(*) FROM d WHERE d.run_type = rt.run_type) AS feed_rows,
  (SELECT sum(amount) FROM d WHERE d.run_type = rt.run_type) AS feed_amount,
  (SELECT count(*) FROM earnings e WHERE e.pay_month = (SELECT pm FROM m) AND e.run_type = rt.run_type)
    AS earnings_rows,
  (SELECT sum(amount) FROM earnings e WHERE e.pay_month = (SELECT pm FROM m) AND e.run_type = rt.run_type)
    AS earnings_amount
FROM rt
