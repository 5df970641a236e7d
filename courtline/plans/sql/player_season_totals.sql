-- Per (season, person): games, minutes, totals, points per game and true shooting.
WITH t AS (
  SELECT season, person_id, count(DISTINCT game_id) AS games,
    coalesce(sum("min"), 0)::DOUBLE AS minutes, coalesce(sum(pts), 0)::DOUBLE AS pts,
    coalesce(sum(reb), 0)::DOUBLE AS reb, coalesce(sum(ast), 0)::DOUBLE AS ast,
    coalesce(sum(fga), 0)::DOUBLE AS fga, coalesce(sum(fta), 0)::DOUBLE AS fta
  FROM ({{clean_player_games}}) WHERE person_id IS NOT NULL AND season IS NOT NULL
  GROUP BY season, person_id)
SELECT season, person_id, games, minutes, pts, reb, ast, fga, fta,
  pts / greatest(games, 1) AS pts_per_game,
  CASE WHEN 2.0::DOUBLE * (fga + 0.44::DOUBLE * fta) <> 0 THEN pts / (2.0::DOUBLE * (fga + 0.44::DOUBLE * fta)) ELSE 0.0 END AS ts_pct
FROM t
