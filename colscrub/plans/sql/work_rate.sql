-- work_rate: raw work rates, kept when low, medium or high in any case.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT attacking_work_rate, defensive_work_rate FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (attacking_work_rate, defensive_work_rate))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN lower(t) IN ('low', 'medium', 'high') THEN t END AS cleaned,
       n AS "rows"
FROM g
