-- Player feed rows renamed, dated, with minutes coerced and idle players' missing counts filled.
SELECT personId AS person_id, gameId AS game_id, {{_parse_date}} AS game_date, playerName AS player_name,
  teamCity AS team_city, teamName AS team_name, opponentTeamCity AS opponent_team_city,
  opponentTeamName AS opponent_team_name, home, m AS "min",
  CASE WHEN coalesce(m, 0) = 0 THEN coalesce(pts, 0) ELSE pts END AS pts,
  CASE WHEN coalesce(m, 0) = 0 THEN coalesce(reb, 0) ELSE reb END AS reb,
  CASE WHEN coalesce(m, 0) = 0 THEN coalesce(ast, 0) ELSE ast END AS ast,
  CASE WHEN coalesce(m, 0) = 0 THEN coalesce(stl, 0) ELSE stl END AS stl,
  CASE WHEN coalesce(m, 0) = 0 THEN coalesce(blk, 0) ELSE blk END AS blk,
  CASE WHEN coalesce(m, 0) = 0 THEN coalesce(tov, 0) ELSE tov END AS tov,
  CASE WHEN coalesce(m, 0) = 0 THEN coalesce(fgm, 0) ELSE fgm END AS fgm,
  CASE WHEN coalesce(m, 0) = 0 THEN coalesce(fga, 0) ELSE fga END AS fga,
  CASE WHEN coalesce(m, 0) = 0 THEN coalesce(fg3m, 0) ELSE fg3m END AS fg3m,
  CASE WHEN coalesce(m, 0) = 0 THEN coalesce(fg3a, 0) ELSE fg3a END AS fg3a,
  CASE WHEN coalesce(m, 0) = 0 THEN coalesce(ftm, 0) ELSE ftm END AS ftm,
  CASE WHEN coalesce(m, 0) = 0 THEN coalesce(fta, 0) ELSE fta END AS fta,
  plusMinus AS plus_minus, loadedAt AS loaded_at, sourceFile AS source_file, sourceRow AS source_row
FROM (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace("min", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                 THEN CAST(regexp_replace("min", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS m
  FROM player_games)
