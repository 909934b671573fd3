-- Runs of consecutive distinct earnings keys that are all NOT IN the backup.
WITH keys AS (
  SELECT earning_id, count(*) AS n FROM earnings WHERE earning_id IS NOT NULL GROUP BY earning_id
), missing AS (
  SELECT DISTINCT earning_id FROM earnings
  WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)
), flagged AS (
  SELECT k.earning_id, k.n, m.earning_id IS NOT NULL AS is_missing,
         row_number() OVER (ORDER BY k.earning_id) AS pos
  FROM keys k LEFT JOIN missing m USING (earning_id)
), islands AS (
  SELECT *, pos - row_number() OVER (ORDER BY earning_id) AS grp FROM flagged WHERE is_missing
)
SELECT min(earning_id) AS first_key, max(earning_id) AS last_key,
       count(*) AS keys, sum(n) AS rows
FROM islands GROUP BY grp
