-- player_id: raw ids, kept when 1 to 8 ASCII digits.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT id FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (id))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN regexp_matches(t, '^[0-9]{1,8}\n?$') THEN t END AS cleaned,
       n AS "rows"
FROM g
