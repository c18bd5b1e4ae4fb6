-- stars: raw star scores, cleaned as one ASCII digit worth 0 to 5.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT weak_foot, skill_moves, international_reputation FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (weak_foot, skill_moves, international_reputation))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN regexp_matches(t, '^[0-5]\n?$') THEN CAST(substr(t, 1, 1) AS INTEGER) END AS cleaned,
       n AS "rows"
FROM g
