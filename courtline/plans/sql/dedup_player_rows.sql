-- First delivered player row per (person, game), with the group's size.
SELECT person_id, game_id, source_file, source_row, pts, rows_in_group FROM (
  SELECT personId AS person_id, gameId AS game_id, sourceFile AS source_file, sourceRow AS source_row, pts,
    count(*) OVER (PARTITION BY personId, gameId) AS rows_in_group,
    row_number() OVER (PARTITION BY personId, gameId ORDER BY loadedAt, sourceFile, sourceRow) AS rn
  FROM player_games) WHERE rn = 1
