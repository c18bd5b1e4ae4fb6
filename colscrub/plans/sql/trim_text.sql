-- trim_text: raw names with the space character stripped from both ends.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT full_name, short_name, team_name FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (full_name, short_name, team_name))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw, t AS cleaned, n AS "rows"
FROM g
