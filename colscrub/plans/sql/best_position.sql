-- best_position: raw positions, kept when one of the 27 position codes in any case.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT best_position FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (best_position))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN lower(t) IN ('ls', 'st', 'rs', 'lw', 'lf', 'cf', 'rf', 'rw', 'lam', 'cam', 'ram',
                              'lm', 'lcm', 'cm', 'rcm', 'rm', 'lwb', 'ldm', 'cdm', 'rdm', 'rwb',
                              'lb', 'lcb', 'cb', 'rcb', 'rb', 'gk') THEN t END AS cleaned,
       n AS "rows"
FROM g
