-- parse_index: raw record numbers, cleaned as the signed integer part.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT index FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (index))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN regexp_matches(t, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$')
            THEN TRY_CAST(regexp_extract(t, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END AS cleaned,
       n AS "rows"
FROM g
