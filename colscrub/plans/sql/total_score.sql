-- total_score: raw totals, cleaned as the integer part of a non-negative decimal.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT total_attacking, total_skill, total_movement, total_power, total_mentality, total_defending, total_goalkeeping, total_stats, base_stats FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (total_attacking, total_skill, total_movement, total_power, total_mentality, total_defending, total_goalkeeping, total_stats, base_stats))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN regexp_matches(t, '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$')
            THEN TRY_CAST(regexp_extract(t, '^([0-9]+)', 1) AS INTEGER) END AS cleaned,
       n AS "rows"
FROM g
