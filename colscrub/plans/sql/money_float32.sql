-- money_float32: raw euro amounts converted with 32-bit float arithmetic.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT value, release_clause, wage FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (value, release_clause, wage))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN regexp_matches(t, '^€([0-9]+\.?[0-9]*|\.[0-9]+)[KM]?\n?$')
            THEN CAST(round(CAST(CAST(
                   CAST(TRY_CAST(regexp_extract(t, '^€([0-9.]+)', 1) AS FLOAT) AS DOUBLE)
                   * CASE WHEN column_name = 'wage' THEN
                            CASE regexp_extract(t, '^€[0-9.]+([KM]?)', 1) WHEN 'K' THEN 1.0 WHEN 'M' THEN 1000.0 ELSE 0.001 END
                          ELSE
                            CASE regexp_extract(t, '^€[0-9.]+([KM]?)', 1) WHEN 'K' THEN 0.001 WHEN 'M' THEN 1.0 ELSE 0.000001 END
                     END AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS cleaned,
       n AS "rows"
FROM g
