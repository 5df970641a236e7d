-- One spelling per code: own side first, then earliest delivered row.
WITH clean AS ({{clean_team_games}}),
c AS (
  SELECT player_team_abbr AS team_abbr, team_name, team_city, 0 AS side, loaded_at, source_file, source_row FROM clean
  UNION ALL
  SELECT opponent_team_abbr, opponent_team_name, opponent_team_city, 1, loaded_at, source_file, source_row FROM clean)
SELECT team_abbr, team_name, team_city FROM (
  SELECT *, row_number() OVER (PARTITION BY team_abbr ORDER BY side, loaded_at, source_file, source_row) AS rn FROM c)
WHERE rn = 1
