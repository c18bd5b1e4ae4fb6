-- rating: raw ratings, cleaned as 1-3 ASCII digits worth 0 to 100.
WITH v AS (
  SELECT column_name, raw
  FROM (SELECT overall_rating, potential, best_overall, growth, crossing, finishing, heading_accuracy, short_passing, volleys, dribbling, curve, fk_accuracy, long_passing, ball_control, acceleration, sprint_speed, agility, reactions, balance, shot_power, jumping, stamina, strength, long_shots, aggression, interceptions, positioning, vision, penalties, composure, marking, standing_tackle, sliding_tackle, gk_diving, gk_handling, gk_kicking, gk_positioning, gk_reflexes, pac, sho, pas, dri, def_, phy FROM player_rows)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (overall_rating, potential, best_overall, growth, crossing, finishing, heading_accuracy, short_passing, volleys, dribbling, curve, fk_accuracy, long_passing, ball_control, acceleration, sprint_speed, agility, reactions, balance, shot_power, jumping, stamina, strength, long_shots, aggression, interceptions, positioning, vision, penalties, composure, marking, standing_tackle, sliding_tackle, gk_diving, gk_handling, gk_kicking, gk_positioning, gk_reflexes, pac, sho, pas, dri, def_, phy))
),
g AS (
  SELECT column_name, raw, trim(raw, ' ') AS t, count(*) AS n
  FROM v
  GROUP BY column_name, raw
)
SELECT column_name, raw,
       CASE WHEN regexp_matches(t, '^[0-9]{1,3}\n?$')
             AND CAST(regexp_extract(t, '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 100
            THEN CAST(regexp_extract(t, '^([0-9]+)', 1) AS INTEGER) END AS cleaned,
       n AS "rows"
FROM g
