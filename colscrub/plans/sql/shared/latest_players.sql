-- latest_players: for each valid id and version, the cleaned row of the file that arrived last.
WITH cleaned AS (
SELECT
  CASE WHEN regexp_matches(trim("index", ' '), '^[ \t\n\x0B\f\r]*[+-]?[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("index", ' '), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END AS "index",
  CASE WHEN regexp_matches(trim("update_version", ' '), '^[0-9]{6}\n?$') THEN trim("update_version", ' ') END AS "update_version",
  CASE WHEN regexp_matches(trim("age", ' '), '^[0-9]{2}\n?$') AND CAST(substr(trim("age", ' '), 1, 2) AS INTEGER) BETWEEN 16 AND 65 THEN CAST(substr(trim("age", ' '), 1, 2) AS INTEGER) END AS "age",
  CASE WHEN regexp_matches(trim("overall_rating", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("overall_rating", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("overall_rating", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "overall_rating",
  trim("team_name", ' ') AS "team_name",
  CASE WHEN regexp_matches(trim("id", ' '), '^[0-9]{1,8}\n?$') THEN trim("id", ' ') END AS "id",
  CASE WHEN regexp_matches(trim("value", ' '), '^€([0-9]+\.?[0-9]*|\.[0-9]+)[KM]?\n?$') THEN CAST(round(TRY_CAST(regexp_extract(trim("value", ' '), '^€([0-9.]+)', 1) AS DECIMAL(24,6)) * CAST(CASE regexp_extract(trim("value", ' '), '^€[0-9.]+([KM]?)', 1) WHEN 'K' THEN 0.001 WHEN 'M' THEN 1 ELSE 0.000001 END AS DECIMAL(10,6)), 2) AS DOUBLE) END AS "value",
  CASE WHEN regexp_matches(trim("wage", ' '), '^€([0-9]+\.?[0-9]*|\.[0-9]+)[KM]?\n?$') THEN CAST(round(TRY_CAST(regexp_extract(trim("wage", ' '), '^€([0-9.]+)', 1) AS DECIMAL(24,6)) * CAST(CASE regexp_extract(trim("wage", ' '), '^€[0-9.]+([KM]?)', 1) WHEN 'K' THEN 1 WHEN 'M' THEN 1000 ELSE 0.001 END AS DECIMAL(10,6)), 2) AS DOUBLE) END AS "wage",
  file_name
FROM player_rows
)
SELECT cleaned.*
FROM cleaned LEFT JOIN feed_files USING (file_name)
WHERE id IS NOT NULL AND cleaned.update_version IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY id, cleaned.update_version
  ORDER BY arrived_at DESC NULLS LAST, file_name DESC, "index" DESC NULLS LAST, overall_rating DESC NULLS LAST,
    "value" DESC NULLS LAST, wage DESC NULLS LAST, team_name DESC NULLS LAST, age DESC NULLS LAST) = 1
