-- Rows per feed and season, rows loaded more than seven days after the game, and the longest delay.
WITH r AS (
  SELECT 'team' AS feed, {{_parse_date}} AS game_date, loadedAt FROM team_games
  UNION ALL SELECT 'player', {{_parse_date}}, loadedAt FROM player_games),
d AS (
  SELECT feed, CAST(sy AS VARCHAR) || '-' || CAST(sy + 1 AS VARCHAR) AS season,
    epoch_us(loadedAt) - epoch_us(game_date) AS delay_us
  FROM (SELECT *, CASE WHEN month(game_date) >= 8 THEN year(game_date) ELSE year(game_date) - 1 END AS sy FROM r
        WHERE game_date IS NOT NULL))
SELECT feed, season, count(*) AS rows, count(*) FILTER (WHERE delay_us > 7 * 86400000000) AS late_rows,
  max(delay_us) / 86400000000.0::DOUBLE AS max_delay_days
FROM d GROUP BY feed, season
