-- height_cm: raw heights in centimetres between 120 and 240.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT height FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (height))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN regexp_matches(t, '^([0-9]+\.?[0-9]*|\.[0-9]+)cm\n?$')
             AND TRY_CAST(regexp_extract(t, '^([0-9.]+)', 1) AS DECIMAL(38,18)) BETWEEN 120 AND 240
            THEN CAST(round(TRY_CAST(regexp_extract(t, '^([0-9.]+)', 1) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS cleaned,
       n AS "rows"
FROM g
