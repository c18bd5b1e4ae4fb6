-- preferred_foot: raw feet, kept when left or right in any case.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT preferred_foot FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (preferred_foot))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN lower(t) IN ('left', 'right') THEN t END AS cleaned,
       n AS "rows"
FROM g
