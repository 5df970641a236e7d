-- First delivered team row per (game id, own code), with the group's size.
WITH typed AS (
  SELECT *,
    lower(regexp_replace(coalesce(teamName, ''), '^\s+|\s+$', '', 'g')) AS own_n,
    lower(regexp_replace(coalesce(teamCity, ''), '^\s+|\s+$', '', 'g')) AS own_c
  FROM team_games),
sides AS (SELECT DISTINCT own_n AS n, own_c AS c FROM typed),
codes AS ({{_side_codes}})
SELECT game_id, player_team_abbr, source_file, source_row, team_score, rows_in_group FROM (
  SELECT gameId AS game_id, codes.code AS player_team_abbr, sourceFile AS source_file, sourceRow AS source_row,
    teamScore AS team_score,
    count(*) OVER (PARTITION BY gameId, codes.code) AS rows_in_group,
    row_number() OVER (PARTITION BY gameId, codes.code ORDER BY loadedAt, sourceFile, sourceRow) AS rn
  FROM typed JOIN codes ON codes.n = typed.own_n AND codes.c = typed.own_c) WHERE rn = 1
