-- Longest runs of wins and of losses per season and team, both sides of every game.
WITH g AS (
  SELECT season, player_team_abbr AS team, win,
    row_number() OVER (PARTITION BY season, player_team_abbr ORDER BY game_date, game_id NULLS LAST) AS i
  FROM ({{_clean_team_by_side}})
  WHERE season IS NOT NULL AND game_date IS NOT NULL AND win IN (0, 1)),
r AS (
  SELECT season, team, win, i - row_number() OVER (PARTITION BY season, team, win ORDER BY i) AS island FROM g),
runs AS (SELECT season, team, win, count(*) AS len FROM r GROUP BY season, team, win, island)
SELECT c.season, c.team, c.games,
  coalesce((SELECT max(len) FROM runs WHERE runs.season = c.season AND runs.team = c.team AND win = 1), 0)::BIGINT AS longest_win_streak,
  coalesce((SELECT max(len) FROM runs WHERE runs.season = c.season AND runs.team = c.team AND win = 0), 0)::BIGINT AS longest_losing_streak
FROM (SELECT season, team, count(*) AS games FROM g GROUP BY season, team) c
