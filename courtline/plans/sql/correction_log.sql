WITH team_rows AS (
  SELECT DISTINCT gameId, home, loadedAt, sourceFile, sourceRow,
         teamScore, opponentScore, fieldGoalsMade, fieldGoalsAttempted, threePointersMade, threePointersAttempted, freeThrowsMade, freeThrowsAttempted, reb, oreb, dreb, ast, tov, stl, blk, plusMinus
  FROM team_games WHERE gameId IS NOT NULL AND home IS NOT NULL
), team_values AS (
  SELECT 'team' AS feed, gameId AS game_id, CAST(NULL AS BIGINT) AS person_id, home AS other, loadedAt, sourceFile, sourceRow,
         unnest(['teamScore', 'opponentScore', 'fieldGoalsMade', 'fieldGoalsAttempted', 'threePointersMade', 'threePointersAttempted', 'freeThrowsMade', 'freeThrowsAttempted', 'reb', 'oreb', 'dreb', 'ast', 'tov', 'stl', 'blk', 'plusMinus']) AS measure,
         unnest([teamScore, opponentScore, fieldGoalsMade, fieldGoalsAttempted, threePointersMade, threePointersAttempted, freeThrowsMade, freeThrowsAttempted, reb, oreb, dreb, ast, tov, stl, blk, plusMinus]) AS new_value
  FROM team_rows
), player_rows AS (
  SELECT DISTINCT gameId, personId, loadedAt, sourceFile, sourceRow,
         pts, reb, ast, stl, blk, tov, fgm, fga, fg3m, fg3a, ftm, fta, plusMinus
  FROM player_games WHERE personId IS NOT NULL AND gameId IS NOT NULL
), player_values AS (
  SELECT 'player' AS feed, gameId AS game_id, personId AS person_id, personId AS other, loadedAt, sourceFile, sourceRow,
         unnest(['pts', 'reb', 'ast', 'stl', 'blk', 'tov', 'fgm', 'fga', 'fg3m', 'fg3a', 'ftm', 'fta', 'plusMinus']) AS measure,
         unnest([pts, reb, ast, stl, blk, tov, fgm, fga, fg3m, fg3a, ftm, fta, plusMinus]) AS new_value
  FROM player_rows
), compared AS (
  SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS delivery
  FROM (SELECT * FROM team_values UNION ALL SELECT * FROM player_values)
  WINDOW w AS (PARTITION BY feed, game_id, other, measure ORDER BY loadedAt, sourceFile, sourceRow)
)
SELECT feed, sourceFile AS source_file, sourceRow AS source_row, measure, game_id, person_id, old_value, new_value
FROM compared WHERE delivery > 1 AND old_value IS DISTINCT FROM new_value
