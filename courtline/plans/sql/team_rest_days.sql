-- Days since each team's previous game of the season, both sides of every game.
SELECT season, team, game_id, game_date,
  CAST(date_diff('day', CAST(lag(game_date) OVER (PARTITION BY season, team ORDER BY game_date, game_id) AS DATE),
                 CAST(game_date AS DATE)) AS INTEGER) AS rest_days
FROM (SELECT season, player_team_abbr AS team, game_id, game_date FROM ({{_clean_team_by_side}})
      WHERE season IS NOT NULL AND game_date IS NOT NULL)
