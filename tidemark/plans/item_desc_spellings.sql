-- Item codes with more than one spelling of item_desc; the usual one is the most frequent, then the smallest.
WITH s AS (
  SELECT item_code, item_desc, count(*) AS n FROM earnings GROUP BY item_code, item_desc
), r AS (
  SELECT *, row_number() OVER (PARTITION BY item_code ORDER BY n DESC, item_desc) AS rk FROM s
)
SELECT item_code, count(*) AS spellings, sum(n) AS rows,
       max(CASE WHEN rk = 1 THEN item_desc END) AS usual_desc
FROM r GROUP BY item_code HAVING count(*) > 1
