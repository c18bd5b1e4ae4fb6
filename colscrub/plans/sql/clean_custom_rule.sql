-- clean_custom_rule: the cleaned player table with euro amounts computed in
-- 32-bit float arithmetic (value and release_clause in millions, wage in thousands).
WITH well_formed_urls AS ({well_formed_urls})
SELECT
  CASE WHEN regexp_matches(trim("index", ' '), '^[ \t\n\x0B\f\r]*[+-]?[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("index", ' '), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END AS "index",
  CASE WHEN trim("profile_url", ' ') IN (FROM well_formed_urls) THEN trim("profile_url", ' ') END AS "profile_url",
  CASE WHEN regexp_matches(trim("update_version", ' '), '^[0-9]{6}\n?$') THEN trim("update_version", ' ') END AS "update_version",
  CASE WHEN trim("picture_url", ' ') IN (FROM well_formed_urls) THEN trim("picture_url", ' ') END AS "picture_url",
  trim("full_name", ' ') AS "full_name",
  trim("short_name", ' ') AS "short_name",
  CASE WHEN regexp_matches(trim("age", ' '), '^[0-9]{2}\n?$') AND CAST(substr(trim("age", ' '), 1, 2) AS INTEGER) BETWEEN 16 AND 65 THEN CAST(substr(trim("age", ' '), 1, 2) AS INTEGER) END AS "age",
  CASE WHEN regexp_matches(trim("overall_rating", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("overall_rating", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("overall_rating", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "overall_rating",
  CASE WHEN regexp_matches(trim("potential", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("potential", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("potential", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "potential",
  trim("team_name", ' ') AS "team_name",
  CASE WHEN trim("team_profile_url", ' ') IN (FROM well_formed_urls) THEN trim("team_profile_url", ' ') END AS "team_profile_url",
  CASE WHEN trim("team_picture_url", ' ') IN (FROM well_formed_urls) THEN trim("team_picture_url", ' ') END AS "team_picture_url",
  regexp_replace(trim("team_contract", ' '), '["\t\n\x0B\f\r ]', '', 'g') AS "team_contract",
  CASE WHEN regexp_matches(trim("id", ' '), '^[0-9]{1,8}\n?$') THEN trim("id", ' ') END AS "id",
  CASE WHEN regexp_matches(trim("height", ' '), '^([0-9]+\.?[0-9]*|\.[0-9]+)cm\n?$') AND TRY_CAST(regexp_extract(trim("height", ' '), '^([0-9.]+)', 1) AS DECIMAL(38,18)) BETWEEN 120 AND 240 THEN CAST(round(TRY_CAST(regexp_extract(trim("height", ' '), '^([0-9.]+)', 1) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS "height",
  CASE WHEN regexp_matches(trim("weight", ' '), '^([0-9]+\.?[0-9]*|\.[0-9]+)kg\n?$') AND TRY_CAST(regexp_extract(trim("weight", ' '), '^([0-9.]+)', 1) AS DECIMAL(38,18)) BETWEEN 40 AND 115 THEN CAST(round(TRY_CAST(regexp_extract(trim("weight", ' '), '^([0-9.]+)', 1) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS "weight",
  CASE WHEN lower(trim("preferred_foot", ' ')) IN ('left', 'right') THEN trim("preferred_foot", ' ') END AS "preferred_foot",
  CASE WHEN regexp_matches(trim("best_overall", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("best_overall", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("best_overall", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "best_overall",
  CASE WHEN lower(trim("best_position", ' ')) IN ('ls', 'st', 'rs', 'lw', 'lf', 'cf', 'rf', 'rw', 'lam', 'cam', 'ram', 'lm', 'lcm', 'cm', 'rcm', 'rm', 'lwb', 'ldm', 'cdm', 'rdm', 'rwb', 'lb', 'lcb', 'cb', 'rcb', 'rb', 'gk') THEN trim("best_position", ' ') END AS "best_position",
  CASE WHEN regexp_matches(trim("growth", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("growth", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("growth", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "growth",
  CASE WHEN regexp_matches(trim("joined", ' '), '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$') AND right(trim("joined", ' '), 4) <> '0000' THEN CAST(try_strptime(trim("joined", ' '), '%b %d, %Y') AS DATE) END AS "joined",
  CASE WHEN regexp_matches(trim("loan_date_end", ' '), '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$') AND right(trim("loan_date_end", ' '), 4) <> '0000' THEN CAST(try_strptime(trim("loan_date_end", ' '), '%b %d, %Y') AS DATE) END AS "loan_date_end",
  CASE WHEN regexp_matches(trim("value", ' '), '^€([0-9]+\.?[0-9]*|\.[0-9]+)[KM]?\n?$') THEN CAST(round(CAST(CAST(CAST(TRY_CAST(regexp_extract(trim("value", ' '), '^€([0-9.]+)', 1) AS FLOAT) AS DOUBLE) * CASE regexp_extract(trim("value", ' '), '^€[0-9.]+([KM]?)', 1) WHEN 'K' THEN 0.001 WHEN 'M' THEN 1.0 ELSE 0.000001 END AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS "value",
  CASE WHEN regexp_matches(trim("wage", ' '), '^€([0-9]+\.?[0-9]*|\.[0-9]+)[KM]?\n?$') THEN CAST(round(CAST(CAST(CAST(TRY_CAST(regexp_extract(trim("wage", ' '), '^€([0-9.]+)', 1) AS FLOAT) AS DOUBLE) * CASE regexp_extract(trim("wage", ' '), '^€[0-9.]+([KM]?)', 1) WHEN 'K' THEN 1.0 WHEN 'M' THEN 1000.0 ELSE 0.001 END AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS "wage",
  CASE WHEN regexp_matches(trim("release_clause", ' '), '^€([0-9]+\.?[0-9]*|\.[0-9]+)[KM]?\n?$') THEN CAST(round(CAST(CAST(CAST(TRY_CAST(regexp_extract(trim("release_clause", ' '), '^€([0-9.]+)', 1) AS FLOAT) AS DOUBLE) * CASE regexp_extract(trim("release_clause", ' '), '^€[0-9.]+([KM]?)', 1) WHEN 'K' THEN 0.001 WHEN 'M' THEN 1.0 ELSE 0.000001 END AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS "release_clause",
  CASE WHEN regexp_matches(trim("total_attacking", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_attacking", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "total_attacking",
  CASE WHEN regexp_matches(trim("crossing", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("crossing", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("crossing", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "crossing",
  CASE WHEN regexp_matches(trim("finishing", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("finishing", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("finishing", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "finishing",
  CASE WHEN regexp_matches(trim("heading_accuracy", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("heading_accuracy", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("heading_accuracy", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "heading_accuracy",
  CASE WHEN regexp_matches(trim("short_passing", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("short_passing", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("short_passing", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "short_passing",
  CASE WHEN regexp_matches(trim("volleys", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("volleys", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("volleys", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "volleys",
  CASE WHEN regexp_matches(trim("total_skill", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_skill", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "total_skill",
  CASE WHEN regexp_matches(trim("dribbling", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("dribbling", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("dribbling", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "dribbling",
  CASE WHEN regexp_matches(trim("curve", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("curve", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("curve", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "curve",
  CASE WHEN regexp_matches(trim("fk_accuracy", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("fk_accuracy", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("fk_accuracy", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "fk_accuracy",
  CASE WHEN regexp_matches(trim("long_passing", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("long_passing", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("long_passing", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "long_passing",
  CASE WHEN regexp_matches(trim("ball_control", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("ball_control", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("ball_control", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "ball_control",
  CASE WHEN regexp_matches(trim("total_movement", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_movement", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "total_movement",
  CASE WHEN regexp_matches(trim("acceleration", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("acceleration", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("acceleration", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "acceleration",
  CASE WHEN regexp_matches(trim("sprint_speed", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("sprint_speed", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("sprint_speed", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "sprint_speed",
  CASE WHEN regexp_matches(trim("agility", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("agility", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("agility", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "agility",
  CASE WHEN regexp_matches(trim("reactions", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("reactions", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("reactions", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "reactions",
  CASE WHEN regexp_matches(trim("balance", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("balance", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("balance", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "balance",
  CASE WHEN regexp_matches(trim("total_power", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_power", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "total_power",
  CASE WHEN regexp_matches(trim("shot_power", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("shot_power", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("shot_power", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "shot_power",
  CASE WHEN regexp_matches(trim("jumping", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("jumping", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("jumping", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "jumping",
  CASE WHEN regexp_matches(trim("stamina", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("stamina", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("stamina", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "stamina",
  CASE WHEN regexp_matches(trim("strength", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("strength", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("strength", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "strength",
  CASE WHEN regexp_matches(trim("long_shots", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("long_shots", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("long_shots", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "long_shots",
  CASE WHEN regexp_matches(trim("total_mentality", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_mentality", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "total_mentality",
  CASE WHEN regexp_matches(trim("aggression", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("aggression", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("aggression", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "aggression",
  CASE WHEN regexp_matches(trim("interceptions", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("interceptions", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("interceptions", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "interceptions",
  CASE WHEN regexp_matches(trim("positioning", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("positioning", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("positioning", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "positioning",
  CASE WHEN regexp_matches(trim("vision", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("vision", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("vision", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "vision",
  CASE WHEN regexp_matches(trim("penalties", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("penalties", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("penalties", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "penalties",
  CASE WHEN regexp_matches(trim("composure", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("composure", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("composure", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "composure",
  CASE WHEN regexp_matches(trim("total_defending", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_defending", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "total_defending",
  CASE WHEN regexp_matches(trim("marking", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("marking", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("marking", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "marking",
  CASE WHEN regexp_matches(trim("standing_tackle", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("standing_tackle", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("standing_tackle", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "standing_tackle",
  CASE WHEN regexp_matches(trim("sliding_tackle", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("sliding_tackle", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("sliding_tackle", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "sliding_tackle",
  CASE WHEN regexp_matches(trim("total_goalkeeping", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_goalkeeping", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "total_goalkeeping",
  CASE WHEN regexp_matches(trim("gk_diving", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("gk_diving", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("gk_diving", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "gk_diving",
  CASE WHEN regexp_matches(trim("gk_handling", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("gk_handling", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("gk_handling", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "gk_handling",
  CASE WHEN regexp_matches(trim("gk_kicking", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("gk_kicking", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("gk_kicking", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "gk_kicking",
  CASE WHEN regexp_matches(trim("gk_positioning", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("gk_positioning", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("gk_positioning", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "gk_positioning",
  CASE WHEN regexp_matches(trim("gk_reflexes", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("gk_reflexes", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("gk_reflexes", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "gk_reflexes",
  CASE WHEN regexp_matches(trim("total_stats", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("total_stats", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "total_stats",
  CASE WHEN regexp_matches(trim("base_stats", ' '), '^[0-9]+(\.[0-9]*)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(trim("base_stats", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "base_stats",
  CASE WHEN regexp_matches(trim("weak_foot", ' '), '^[0-5]\n?$') THEN CAST(substr(trim("weak_foot", ' '), 1, 1) AS INTEGER) END AS "weak_foot",
  CASE WHEN regexp_matches(trim("skill_moves", ' '), '^[0-5]\n?$') THEN CAST(substr(trim("skill_moves", ' '), 1, 1) AS INTEGER) END AS "skill_moves",
  CASE WHEN lower(trim("attacking_work_rate", ' ')) IN ('low', 'medium', 'high') THEN trim("attacking_work_rate", ' ') END AS "attacking_work_rate",
  CASE WHEN lower(trim("defensive_work_rate", ' ')) IN ('low', 'medium', 'high') THEN trim("defensive_work_rate", ' ') END AS "defensive_work_rate",
  CASE WHEN regexp_matches(trim("international_reputation", ' '), '^[0-5]\n?$') THEN CAST(substr(trim("international_reputation", ' '), 1, 1) AS INTEGER) END AS "international_reputation",
  CASE WHEN regexp_matches(trim("pac", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("pac", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("pac", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "pac",
  CASE WHEN regexp_matches(trim("sho", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("sho", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("sho", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "sho",
  CASE WHEN regexp_matches(trim("pas", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("pas", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("pas", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "pas",
  CASE WHEN regexp_matches(trim("dri", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("dri", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("dri", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "dri",
  CASE WHEN regexp_matches(trim("def_", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("def_", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("def_", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "def_",
  CASE WHEN regexp_matches(trim("phy", ' '), '^[0-9]{1,3}\n?$') AND CAST(regexp_extract(trim("phy", ' '), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100 THEN CAST(regexp_extract(trim("phy", ' '), '^([0-9]+)', 1) AS INTEGER) END AS "phy",
  file_name,
  CASE WHEN regexp_matches(regexp_replace(trim("team_contract", ' '), '["\t\n\x0B\f\r ]', '', 'g'), '^[0-9]{1,4}~[^~]*$') THEN make_date(NULLIF(CAST(regexp_extract(regexp_replace(trim("team_contract", ' '), '["\t\n\x0B\f\r ]', '', 'g'), '^([0-9]+)', 1) AS INTEGER), 0), 1, 1) END AS team_contract_start,
  CASE WHEN regexp_matches(regexp_replace(trim("team_contract", ' '), '["\t\n\x0B\f\r ]', '', 'g'), '^[^~]*~[0-9]{1,4}$') THEN make_date(NULLIF(CAST(regexp_extract(regexp_replace(trim("team_contract", ' '), '["\t\n\x0B\f\r ]', '', 'g'), '~([0-9]+)$', 1) AS INTEGER), 0), 1, 1) END AS team_contract_end
FROM player_rows
