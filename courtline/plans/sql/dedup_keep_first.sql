-- First delivered team row per game id, with the group's size.
SELECT game_id, source_file, source_row, team_name, opponent_team_name, team_score, rows_in_group FROM (
  SELECT gameId AS game_id, sourceFile AS source_file, sourceRow AS source_row, teamName AS team_name,
    opponentTeamName AS opponent_team_name, teamScore AS team_score,
    count(*) OVER (PARTITION BY gameId) AS rows_in_group,
    row_number() OVER (PARTITION BY gameId ORDER BY loadedAt, sourceFile, sourceRow) AS rn
  FROM team_games) WHERE rn = 1
