-- Payslips: credits, deductions and net pay per staff number, body and month, with the latest staff record's name.
WITH e AS (SELECT DISTINCT * FROM earnings
), slips AS (
  SELECT staff_no, body_code, pay_month,
         coalesce(sum(CASE WHEN entry_kind = 'C' THEN amount END), 0) AS credits,
         coalesce(sum(CASE WHEN entry_kind = 'D' THEN amount END), 0) AS deductions,
         count(*) AS items
  FROM e GROUP BY staff_no, body_code, pay_month
), people AS (
  SELECT * FROM staff s WHERE staff_id =
    (SELECT max(staff_id) FROM staff t WHERE t.staff_no = s.staff_no AND t.body_code = s.body_code)
)
SELECT slips.staff_no, slips.body_code, pay_month, body_name, full_name, position_title,
       credits, deductions, credits - deductions AS net, items
FROM slips LEFT JOIN people ON people.staff_no = slips.staff_no AND people.body_code = slips.body_code
LEFT JOIN public_bodies b ON b.body_code = slips.body_code
