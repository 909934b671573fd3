-- Missing, orphaned, stale and agreeing counts in one row.
WITH l AS (SELECT DISTINCT * FROM earnings WHERE earning_id IS NOT NULL),
     b AS (SELECT DISTINCT * FROM earnings_backup WHERE earning_id IS NOT NULL),
     lk AS (SELECT earning_id, count(*) AS n FROM l GROUP BY earning_id),
     bk AS (SELECT earning_id, count(*) AS n FROM b GROUP BY earning_id),
     shared AS (SELECT earning_id, count(*) AS n FROM (SELECT * FROM l INTERSECT SELECT * FROM b)
                GROUP BY earning_id),
     cmp AS (SELECT lk.earning_id, (lk.n = coalesce(s.n, 0) AND bk.n = coalesce(s.n, 0)) AS same
             FROM lk JOIN bk USING (earning_id) LEFT JOIN shared s USING (earning_id))
SELECT
  (SELECT count(*) FROM earnings
   WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)) AS missing_rows,
  (SELECT count(*) FROM earnings_backup b WHERE b.earning_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM earnings e WHERE e.earning_id = b.earning_id)) AS orphan_rows,
  (SELECT count(*) FROM cmp WHERE NOT same) AS stale_keys,
  (SELECT count(*) FROM cmp WHERE same) AS same_keys
