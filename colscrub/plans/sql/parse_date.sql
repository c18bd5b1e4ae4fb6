-- parse_date: raw dates written like 'Jul 1, 2004'.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT joined, loan_date_end FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (joined, loan_date_end))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN regexp_matches(t, '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$') AND right(t, 4) <> '0000'
            THEN CAST(try_strptime(t, '%b %d, %Y') AS DATE) END AS cleaned,
       n AS "rows"
FROM g
