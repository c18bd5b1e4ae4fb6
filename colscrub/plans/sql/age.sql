-- age: raw ages, cleaned as two ASCII digits worth 16 to 65.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT age FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (age))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN regexp_matches(t, '^[0-9]{2}\n?$')
             AND CAST(substr(t, 1, 2) AS INTEGER) BETWEEN 16 AND 65
            THEN CAST(substr(t, 1, 2) AS INTEGER) END AS cleaned,
       n AS "rows"
FROM g
