-- update_version: raw versions, kept when exactly six ASCII digits.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT update_version FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (update_version))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN regexp_matches(t, '^[0-9]{6}\n?$') THEN t END AS cleaned,
       n AS "rows"
FROM g
