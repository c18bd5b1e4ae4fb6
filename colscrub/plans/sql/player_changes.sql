-- player_changes: for each version of a player but the first, the change since the version before.
WITH latest AS ({latest_players})
SELECT id, update_version,
  lag(update_version) OVER versions AS previous_version,
  overall_rating - lag(overall_rating) OVER versions AS rating_change,
  round("value" - lag("value") OVER versions, 2) AS value_change,
  round(wage - lag(wage) OVER versions, 2) AS wage_change,
  lag(team_name) OVER versions AS old_team,
  team_name AS new_team
FROM latest
WINDOW versions AS (PARTITION BY id ORDER BY update_version)
QUALIFY previous_version IS NOT NULL
