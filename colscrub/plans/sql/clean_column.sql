-- clean_column: the raw table with only the value column cleaned (millions of euros).
SELECT * REPLACE (CASE WHEN regexp_matches(trim("value", ' '), '^€([0-9]+\.?[0-9]*|\.[0-9]+)[KM]?\n?$') THEN CAST(round(TRY_CAST(regexp_extract(trim("value", ' '), '^€([0-9.]+)', 1) AS DECIMAL(24,6)) * CAST(CASE regexp_extract(trim("value", ' '), '^€[0-9.]+([KM]?)', 1) WHEN 'K' THEN 0.001 WHEN 'M' THEN 1 ELSE 0.000001 END AS DECIMAL(10,6)), 2) AS DOUBLE) END AS "value")
FROM player_rows
