-- reject_counts_by_column: per player column, all rows, raw NULLs and
-- rejected cells (raw value present, cleaned value NULL).
WITH well_formed_urls AS ({well_formed_urls}),
raw AS (
  SELECT row_number() OVER () AS rid, * FROM player_rows
),
cleaned AS (
SELECT rid,
  CAST(CASE WHEN regexp_matches(trim("index", ' '), '^[ \t\n\x0B\f\r]*[+-]?[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("index", ' '), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "index",
  CAST(CASE WHEN trim("profile_url", ' ') IN (FROM well_formed_urls) THEN trim("profile_url", ' ') END AS VARCHAR) AS "profile_url",
  CAST(CASE WHEN regexp_matches(trim("update_version", ' '), '^[0-9]{6}\n?$') THEN trim("update_version", ' ') END AS VARCHAR) AS "update_version",
  CAST(CASE WHEN trim("picture_url", ' ') IN (FROM well_formed_urls) THEN trim("picture_url", ' ') END AS VARCHAR) AS "picture_url",
  CAST(trim("full_name", ' ') AS VARCHAR) AS "full_name",
  CAST(trim("short_name", ' ') AS VARCHAR) AS "short_name",
  CAST(CASE WHEN regexp_matches(trim("age", ' '), '^[0-9]{2}\n?$') AND CAST(substr(trim("age", ' '), 1, 2) AS INTEGER) BETWEEN 16 AND 65 THEN CAST(substr(trim("age", ' '), 1, 2) AS INTEGER) END AS VARCHAR) AS "age",
  CAST(CASE WHEN regexp_matches(trim("overall_rating", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("overall_rating", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("overall_rating", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "overall_rating",
  CAST(CASE WHEN regexp_matches(trim("potential", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("potential", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("potential", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "potential",
  CAST(trim("team_name", ' ') AS VARCHAR) AS "team_name",
  CAST(CASE WHEN trim("team_profile_url", ' ') IN (FROM well_formed_urls) THEN trim("team_profile_url", ' ') END AS VARCHAR) AS "team_profile_url",
  CAST(CASE WHEN trim("team_picture_url", ' ') IN (FROM well_formed_urls) THEN trim("team_picture_url", ' ') END AS VARCHAR) AS "team_picture_url",
  CAST(regexp_replace(trim("team_contract", ' '), '["\t\n\x0B\f\r ]', '', 'g') AS VARCHAR) AS "team_contract",
  CAST(CASE WHEN regexp_matches(trim("id", ' '), '^[0-9]{1,8}\n?$') THEN trim("id", ' ') END AS VARCHAR) AS "id",
  CAST(CASE WHEN regexp_matches(trim("height", ' '), '^([0-9]+\.?[0-9]*|\.[0-9]+)cm\n?$') AND TRY_CAST(regexp_extract(trim("height", ' '), '^([0-9.]+)', 1) AS DECIMAL(38,18)) BETWEEN 120 AND 240 THEN CAST(round(TRY_CAST(regexp_extract(trim("height", ' '), '^([0-9.]+)', 1) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS VARCHAR) AS "height",
  CAST(CASE WHEN regexp_matches(trim("weight", ' '), '^([0-9]+\.?[0-9]*|\.[0-9]+)kg\n?$') AND TRY_CAST(regexp_extract(trim("weight", ' '), '^([0-9.]+)', 1) AS DECIMAL(38,18)) BETWEEN 40 AND 115 THEN CAST(round(TRY_CAST(regexp_extract(trim("weight", ' '), '^([0-9.]+)', 1) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS VARCHAR) AS "weight",
  CAST(CASE WHEN lower(trim("preferred_foot", ' ')) IN ('left', 'right') THEN trim("preferred_foot", ' ') END AS VARCHAR) AS "preferred_foot",
  CAST(CASE WHEN regexp_matches(trim("best_overall", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("best_overall", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("best_overall", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "best_overall",
  CAST(CASE WHEN lower(trim("best_position", ' ')) IN ('ls', 'st', 'rs', 'lw', 'lf', 'cf', 'rf', 'rw', 'lam', 'cam', 'ram', 'lm', 'lcm', 'cm', 'rcm', 'rm', 'lwb', 'ldm', 'cdm', 'rdm', 'rwb', 'lb', 'lcb', 'cb', 'rcb', 'rb', 'gk') THEN trim("best_position", ' ') END AS VARCHAR) AS "best_position",
  CAST(CASE WHEN regexp_matches(trim("growth", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("growth", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("growth", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "growth",
  CAST(CASE WHEN regexp_matches(trim("joined", ' '), '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$') AND right(trim("joined", ' '), 4) <> '0000' THEN CAST(try_strptime(trim("joined", ' '), '%b %d, %Y') AS DATE) END AS VARCHAR) AS "joined",
  CAST(CASE WHEN regexp_matches(trim("loan_date_end", ' '), '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$') AND right(trim("loan_date_end", ' '), 4) <> '0000' THEN CAST(try_strptime(trim("loan_date_end", ' '), '%b %d, %Y') AS DATE) END AS VARCHAR) AS "loan_date_end",
  CAST(CASE WHEN regexp_matches(trim("value", ' '), '^€([0-9]+\.?[0-9]*|\.[0-9]+)[KM]?\n?$') THEN CAST(round(TRY_CAST(regexp_extract(trim("value", ' '), '^€([0-9.]+)', 1) AS DECIMAL(24,6)) * CAST(CASE regexp_extract(trim("value", ' '), '^€[0-9.]+([KM]?)', 1) WHEN 'K' THEN 0.001 WHEN 'M' THEN 1 ELSE 0.000001 END AS DECIMAL(10,6)), 2) AS DOUBLE) END AS VARCHAR) AS "value",
  CAST(CASE WHEN regexp_matches(trim("wage", ' '), '^€([0-9]+\.?[0-9]*|\.[0-9]+)[KM]?\n?$') THEN CAST(round(TRY_CAST(regexp_extract(trim("wage", ' '), '^€([0-9.]+)', 1) AS DECIMAL(24,6)) * CAST(CASE regexp_extract(trim("wage", ' '), '^€[0-9.]+([KM]?)', 1) WHEN 'K' THEN 1 WHEN 'M' THEN 1000 ELSE 0.001 END AS DECIMAL(10,6)), 2) AS DOUBLE) END AS VARCHAR) AS "wage",
  CAST(CASE WHEN regexp_matches(trim("release_clause", ' '), '^€([0-9]+\.?[0-9]*|\.[0-9]+)[KM]?\n?$') THEN CAST(round(TRY_CAST(regexp_extract(trim("release_clause", ' '), '^€([0-9.]+)', 1) AS DECIMAL(24,6)) * CAST(CASE regexp_extract(trim("release_clause", ' '), '^€[0-9.]+([KM]?)', 1) WHEN 'K' THEN 0.001 WHEN 'M' THEN 1 ELSE 0.000001 END AS DECIMAL(10,6)), 2) AS DOUBLE) END AS VARCHAR) AS "release_clause",
  CAST(CASE WHEN regexp_matches(trim("total_attacking", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_attacking", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "total_attacking",
  CAST(CASE WHEN regexp_matches(trim("crossing", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("crossing", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("crossing", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "crossing",
  CAST(CASE WHEN regexp_matches(trim("finishing", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("finishing", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("finishing", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "finishing",
  CAST(CASE WHEN regexp_matches(trim("heading_accuracy", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("heading_accuracy", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("heading_accuracy", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "heading_accuracy",
  CAST(CASE WHEN regexp_matches(trim("short_passing", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("short_passing", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("short_passing", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "short_passing",
  CAST(CASE WHEN regexp_matches(trim("volleys", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("volleys", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("volleys", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "volleys",
  CAST(CASE WHEN regexp_matches(trim("total_skill", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_skill", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "total_skill",
  CAST(CASE WHEN regexp_matches(trim("dribbling", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("dribbling", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("dribbling", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "dribbling",
  CAST(CASE WHEN regexp_matches(trim("curve", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("curve", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("curve", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "curve",
  CAST(CASE WHEN regexp_matches(trim("fk_accuracy", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("fk_accuracy", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("fk_accuracy", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "fk_accuracy",
  CAST(CASE WHEN regexp_matches(trim("long_passing", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("long_passing", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("long_passing", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "long_passing",
  CAST(CASE WHEN regexp_matches(trim("ball_control", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("ball_control", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("ball_control", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "ball_control",
  CAST(CASE WHEN regexp_matches(trim("total_movement", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_movement", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "total_movement",
  CAST(CASE WHEN regexp_matches(trim("acceleration", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("acceleration", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("acceleration", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "acceleration",
  CAST(CASE WHEN regexp_matches(trim("sprint_speed", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("sprint_speed", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("sprint_speed", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "sprint_speed",
  CAST(CASE WHEN regexp_matches(trim("agility", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("agility", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("agility", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "agility",
  CAST(CASE WHEN regexp_matches(trim("reactions", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("reactions", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("reactions", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "reactions",
  CAST(CASE WHEN regexp_matches(trim("balance", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("balance", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("balance", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "balance",
  CAST(CASE WHEN regexp_matches(trim("total_power", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_power", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "total_power",
  CAST(CASE WHEN regexp_matches(trim("shot_power", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("shot_power", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("shot_power", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "shot_power",
  CAST(CASE WHEN regexp_matches(trim("jumping", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("jumping", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("jumping", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "jumping",
  CAST(CASE WHEN regexp_matches(trim("stamina", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("stamina", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("stamina", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "stamina",
  CAST(CASE WHEN regexp_matches(trim("strength", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("strength", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("strength", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "strength",
  CAST(CASE WHEN regexp_matches(trim("long_shots", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("long_shots", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("long_shots", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "long_shots",
  CAST(CASE WHEN regexp_matches(trim("total_mentality", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_mentality", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "total_mentality",
  CAST(CASE WHEN regexp_matches(trim("aggression", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("aggression", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("aggression", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "aggression",
  CAST(CASE WHEN regexp_matches(trim("interceptions", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("interceptions", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("interceptions", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "interceptions",
  CAST(CASE WHEN regexp_matches(trim("positioning", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("positioning", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("positioning", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "positioning",
  CAST(CASE WHEN regexp_matches(trim("vision", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("vision", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("vision", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "vision",
  CAST(CASE WHEN regexp_matches(trim("penalties", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("penalties", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("penalties", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "penalties",
  CAST(CASE WHEN regexp_matches(trim("composure", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("composure", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("composure", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "composure",
  CAST(CASE WHEN regexp_matches(trim("total_defending", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_defending", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "total_defending",
  CAST(CASE WHEN regexp_matches(trim("marking", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("marking", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("marking", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "marking",
  CAST(CASE WHEN regexp_matches(trim("standing_tackle", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("standing_tackle", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("standing_tackle", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "standing_tackle",
  CAST(CASE WHEN regexp_matches(trim("sliding_tackle", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("sliding_tackle", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("sliding_tackle", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "sliding_tackle",
  CAST(CASE WHEN regexp_matches(trim("total_goalkeeping", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_goalkeeping", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "total_goalkeeping",
  CAST(CASE WHEN regexp_matches(trim("gk_diving", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("gk_diving", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("gk_diving", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "gk_diving",
  CAST(CASE WHEN regexp_matches(trim("gk_handling", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("gk_handling", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("gk_handling", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "gk_handling",
  CAST(CASE WHEN regexp_matches(trim("gk_kicking", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("gk_kicking", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("gk_kicking", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "gk_kicking",
  CAST(CASE WHEN regexp_matches(trim("gk_positioning", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("gk_positioning", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("gk_positioning", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "gk_positioning",
  CAST(CASE WHEN regexp_matches(trim("gk_reflexes", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("gk_reflexes", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("gk_reflexes", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "gk_reflexes",
  CAST(CASE WHEN regexp_matches(trim("total_stats", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_stats", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "total_stats",
  CAST(CASE WHEN regexp_matches(trim("base_stats", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("base_stats", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "base_stats",
  CAST(CASE WHEN regexp_matches(trim("weak_foot", ' '), '^[0-5]\n?$') THEN CAST(substr(trim("weak_foot", ' '), 1, 1) AS INTEGER) END AS VARCHAR) AS "weak_foot",
  CAST(CASE WHEN regexp_matches(trim("skill_moves", ' '), '^[0-5]\n?$') THEN CAST(substr(trim("skill_moves", ' '), 1, 1) AS INTEGER) END AS VARCHAR) AS "skill_moves",
  CAST(CASE WHEN lower(trim("attacking_work_rate", ' ')) IN ('low', 'medium', 'high') THEN trim("attacking_work_rate", ' ') END AS VARCHAR) AS "attacking_work_rate",
  CAST(CASE WHEN lower(trim("defensive_work_rate", ' ')) IN ('low', 'medium', 'high') THEN trim("defensive_work_rate", ' ') END AS VARCHAR) AS "defensive_work_rate",
  CAST(CASE WHEN regexp_matches(trim("international_reputation", ' '), '^[0-5]\n?$') THEN CAST(substr(trim("international_reputation", ' '), 1, 1) AS INTEGER) END AS VARCHAR) AS "international_reputation",
  CAST(CASE WHEN regexp_matches(trim("pac", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("pac", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("pac", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "pac",
  CAST(CASE WHEN regexp_matches(trim("sho", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("sho", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("sho", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "sho",
  CAST(CASE WHEN regexp_matches(trim("pas", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("pas", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("pas", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "pas",
  CAST(CASE WHEN regexp_matches(trim("dri", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("dri", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("dri", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "dri",
  CAST(CASE WHEN regexp_matches(trim("def_", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("def_", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("def_", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "def_",
  CAST(CASE WHEN regexp_matches(trim("phy", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("phy", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("phy", ' '), '^([0-9]+)', 1) AS INTEGER) END AS VARCHAR) AS "phy"
FROM raw
),
raw_long AS (
  SELECT rid, file_name, column_name, raw
  FROM raw UNPIVOT INCLUDE NULLS (raw FOR column_name IN ("index", "profile_url", "update_version", "picture_url", "full_name", "short_name", "age", "overall_rating", "potential", "team_name", "team_profile_url", "team_picture_url", "team_contract", "id", "height", "weight", "preferred_foot", "best_overall", "best_position", "growth", "joined", "loan_date_end", "value", "wage", "release_clause", "total_attacking", "crossing", "finishing", "heading_accuracy", "short_passing", "volleys", "total_skill", "dribbling", "curve", "fk_accuracy", "long_passing", "ball_control", "total_movement", "acceleration", "sprint_speed", "agility", "reactions", "balance", "total_power", "shot_power", "jumping", "stamina", "strength", "long_shots", "total_mentality", "aggression", "interceptions", "positioning", "vision", "penalties", "composure", "total_defending", "marking", "standing_tackle", "sliding_tackle", "total_goalkeeping", "gk_diving", "gk_handling", "gk_kicking", "gk_positioning", "gk_reflexes", "total_stats", "base_stats", "weak_foot", "skill_moves", "attacking_work_rate", "defensive_work_rate", "international_reputation", "pac", "sho", "pas", "dri", "def_", "phy"))
),
clean_long AS (
  SELECT rid, column_name, cleaned
  FROM cleaned UNPIVOT INCLUDE NULLS (cleaned FOR column_name IN ("index", "profile_url", "update_version", "picture_url", "full_name", "short_name", "age", "overall_rating", "potential", "team_name", "team_profile_url", "team_picture_url", "team_contract", "id", "height", "weight", "preferred_foot", "best_overall", "best_position", "growth", "joined", "loan_date_end", "value", "wage", "release_clause", "total_attacking", "crossing", "finishing", "heading_accuracy", "short_passing", "volleys", "total_skill", "dribbling", "curve", "fk_accuracy", "long_passing", "ball_control", "total_movement", "acceleration", "sprint_speed", "agility", "reactions", "balance", "total_power", "shot_power", "jumping", "stamina", "strength", "long_shots", "total_mentality", "aggression", "interceptions", "positioning", "vision", "penalties", "composure", "total_defending", "marking", "standing_tackle", "sliding_tackle", "total_goalkeeping", "gk_diving", "gk_handling", "gk_kicking", "gk_positioning", "gk_reflexes", "total_stats", "base_stats", "weak_foot", "skill_moves", "attacking_work_rate", "defensive_work_rate", "international_reputation", "pac", "sho", "pas", "dri", "def_", "phy"))
),
cells AS (
  SELECT r.rid, r.file_name, r.column_name, r.raw,
         (r.raw IS NOT NULL AND c.cleaned IS NULL) AS is_rejected
  FROM raw_long r JOIN clean_long c USING (rid, column_name)
)
SELECT column_name,
       count(*) AS "rows",
       count(*) FILTER (WHERE raw IS NULL) AS raw_nulls,
       count(*) FILTER (WHERE is_rejected) AS rejected
FROM cells
GROUP BY column_name
