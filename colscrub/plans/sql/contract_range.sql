-- contract_range: raw year ranges split into compact text and start and end dates.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT team_contract FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (team_contract))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
, s AS (
  SELECT column_name, raw, n, regexp_replace(t, '["\t\n\x0B\f\r ]', '', 'g') AS c
  FROM g
)
SELECT column_name, raw,
       c AS team_contract,
       CASE WHEN regexp_matches(c, '^[0-9]{1,4}~[^~]*$')
            THEN make_date(NULLIF(CAST(regexp_extract(c, '^([0-9]+)', 1) AS INTEGER), 0), 1, 1) END
         AS team_contract_start,
       CASE WHEN regexp_matches(c, '^[^~]*~[0-9]{1,4}$')
            THEN make_date(NULLIF(CAST(regexp_extract(c, '~([0-9]+)$', 1) AS INTEGER), 0), 1, 1) END
         AS team_contract_end,
       n AS "rows"
FROM s
