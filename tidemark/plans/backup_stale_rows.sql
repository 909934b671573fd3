-- Keys in both tables whose sets of distinct rows differ.
WITH tagged AS (
  SELECT *, 1 AS in_live, 0 AS in_backup FROM earnings WHERE earning_id IS NOT NULL
  UNION ALL
  SELECT *, 0, 1 FROM earnings_backup WHERE earning_id IS NOT NULL
), per_row AS (
  SELECT earning_id, amount, sum(in_live) AS ln, sum(in_backup) AS bn
  FROM tagged
  GROUP BY earning_id, staff_no, pay_month, run_type, item_code, item_desc, entry_kind,
           amount, body_code, loaded_at
), per_key AS (
  SELECT earning_id,
         sum(ln) AS live_rows, sum(bn) AS backup_rows,
         count(*) FILTER (WHERE ln > 0) AS ld, count(*) FILTER (WHERE bn > 0) AS bd,
         count(*) FILTER (WHERE ln > 0 AND bn > 0) AS sd,
         max(amount) FILTER (WHERE ln > 0) AS la, max(amount) FILTER (WHERE bn > 0) AS ba
  FROM per_row GROUP BY earning_id
)
SELECT earning_id, live_rows, backup_rows,
       CASE WHEN ld = 1 THEN la END AS live_amount,
       CASE WHEN bd = 1 THEN ba END AS backup_amount
FROM per_key
WHERE ld > 0 AND bd > 0 AND NOT (ld = sd AND bd = sd)
