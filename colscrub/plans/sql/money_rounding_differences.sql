-- money_rounding_differences: distinct euro amounts whose exact result and 32-bit
-- float result are both present and differ at 2 decimals.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT "value", release_clause, wage FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN ("value", release_clause, wage))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  WHERE regexp_matches(trim(raw, ' '), '^€([0-9]+\.?[0-9]*|\.[0-9]+)[KM]?\n?$')
  GROUP BY column_name, raw
),
x AS (
  SELECT column_name, raw, n,
         regexp_extract(t, '^€([0-9.]+)', 1) AS num,
         regexp_extract(t, '^€[0-9.]+([KM]?)', 1) AS unit
  FROM g
),
r AS (
  SELECT column_name, raw, n,
         CAST(round(TRY_CAST(num AS DECIMAL(24,6))
                    * CAST(CASE WHEN column_name = 'wage'
                                THEN CASE unit WHEN 'K' THEN 1 WHEN 'M' THEN 1000 ELSE 0.001 END
                                ELSE CASE unit WHEN 'K' THEN 0.001 WHEN 'M' THEN 1 ELSE 0.000001 END
                           END AS DECIMAL(10,6)), 2) AS DOUBLE) AS exact,
         CAST(round(CAST(CAST(CAST(TRY_CAST(num AS FLOAT) AS DOUBLE)
                    * CASE WHEN column_name = 'wage'
                           THEN CASE unit WHEN 'K' THEN 1.0 WHEN 'M' THEN 1000.0 ELSE 0.001 END
                           ELSE CASE unit WHEN 'K' THEN 0.001 WHEN 'M' THEN 1.0 ELSE 0.000001 END
                      END AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS float32
  FROM x
)
SELECT column_name, raw, exact, float32, n AS "rows"
FROM r
WHERE exact IS NOT NULL AND float32 IS NOT NULL
  AND CAST(exact AS DECIMAL(18,2)) <> CAST(CAST(float32 AS DOUBLE) AS DECIMAL(18,2))
