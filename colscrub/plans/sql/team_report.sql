-- team_report: per version and team, squad size, mean age and rating, total value and wages.
WITH latest AS ({latest_players})
SELECT update_version, team_name, count(*) AS players, avg(age) AS average_age, avg(overall_rating) AS average_rating,
  sum("value") AS total_value, sum(wage) AS total_wage
FROM latest
GROUP BY ALL
