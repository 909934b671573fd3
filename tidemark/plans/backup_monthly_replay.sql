-- Monthly backup replay, stated directly: month m adds the rows loaded by its end whose key
-- is NOT IN the keys of rows loaded before it (all rows, NULL keys too, in the first month;
-- nothing after a first month that copied a NULL key).
WITH e AS (
  SELECT earning_id, CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS load_month
  FROM earnings WHERE loaded_at IS NOT NULL
), months AS (
  SELECT CAST(unnest(generate_series(min(load_month), max(load_month), INTERVAL 1 MONTH)) AS DATE) AS load_month
  FROM e
), first_month AS (SELECT min(load_month) AS fm FROM e
), null_first AS (
  SELECT count(*) > 0 AS has_null FROM e, first_month WHERE earning_id IS NULL AND load_month = fm
), added AS (
  SELECT m.load_month,
    CASE WHEN m.load_month = (SELECT fm FROM first_month)
           THEN (SELECT count(*) FROM e WHERE e.load_month = m.load_month)
         WHEN (SELECT has_null FROM null_first) THEN 0
         ELSE (SELECT count(*) FROM e WHERE e.load_month = m.load_month AND e.earning_id IS NOT NULL
               AND e.earning_id NOT IN (SELECT earning_id FROM e e2
                                        WHERE e2.load_month < m.load_month AND e2.earning_id IS NOT NULL))
    END AS rows_added
  FROM months m
)
SELECT load_month, rows_added, sum(rows_added) OVER (ORDER BY load_month) AS backup_rows FROM added
