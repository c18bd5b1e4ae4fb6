-- money_millions: raw euro amounts in millions, rounded half up to 2 decimals.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT value, release_clause FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (value, release_clause))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN regexp_matches(t, '^€([0-9]+\.?[0-9]*|\.[0-9]+)[KM]?\n?$')
            THEN CAST(round(
                   TRY_CAST(regexp_extract(t, '^€([0-9.]+)', 1) AS DECIMAL(24,6))
                   * CAST(CASE regexp_extract(t, '^€[0-9.]+([KM]?)', 1)
                            WHEN 'K' THEN 0.001 WHEN 'M' THEN 1 ELSE 0.000001 END AS DECIMAL(10,6)),
                   2) AS DOUBLE) END AS cleaned,
       n AS "rows"
FROM g
