-- Games on the day after another game of the same team, and wins in them, per season and team.
WITH g AS (SELECT season, player_team_abbr AS team, game_id, game_date, win FROM ({{_clean_team_by_side}})
           WHERE season IS NOT NULL AND game_date IS NOT NULL),
r AS (SELECT *, date_diff('day', CAST(lag(game_date) OVER (PARTITION BY season, team ORDER BY game_date, game_id) AS DATE),
                          CAST(game_date AS DATE)) AS rest_days FROM g)
SELECT season, team, count(*) AS games, count(*) FILTER (WHERE rest_days = 1) AS b2b_games,
  coalesce(sum(win) FILTER (WHERE rest_days = 1), 0)::BIGINT AS b2b_wins,
  CAST(coalesce(sum(win) FILTER (WHERE rest_days = 1), 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE rest_days = 1), 0) AS b2b_win_pct
FROM r GROUP BY season, team
