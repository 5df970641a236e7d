-- Each distinct raw game date and its parsed timestamp.
SELECT raw_date, game_date FROM (
  SELECT DISTINCT gameDate, gameDate AS raw_date, {{_parse_date}} AS game_date FROM team_games)
