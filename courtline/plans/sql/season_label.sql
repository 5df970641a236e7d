-- Each distinct raw game date, its timestamp and its season label.
SELECT raw_date, game_date,
  CAST(sy AS VARCHAR) || '-' || CAST(sy + 1 AS VARCHAR) AS season
FROM (
  SELECT raw_date, game_date,
    CASE WHEN month(game_date) >= 8 THEN year(game_date) ELSE year(game_date) - 1 END AS sy
  FROM ({{parse_game_dates}}))
