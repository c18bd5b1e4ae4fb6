-- validate_url: raw URLs, kept when they are well-formed HTTP(S) URLs.
WITH well_formed_urls AS ({well_formed_urls}),
v AS (
  SELECT column_name, raw
  FROM (SELECT profile_url, picture_url, team_profile_url, team_picture_url FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (profile_url, picture_url, team_profile_url, team_picture_url))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN t IN (FROM well_formed_urls) THEN t END AS cleaned,
       n AS "rows"
FROM g
