-- Jumps of 1000 or more between neighbouring distinct earnings keys.
WITH k AS (SELECT DISTINCT earning_id FROM earnings WHERE earning_id IS NOT NULL),
     p AS (SELECT earning_id AS b, lag(earning_id) OVER (ORDER BY earning_id) AS a FROM k)
SELECT a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing_keys
FROM p WHERE b - a >= 1000
