-- Guarded shooting percentages of every team row.
SELECT sourceFile AS source_file, sourceRow AS source_row,
  CASE WHEN fieldGoalsAttempted > 0 THEN fieldGoalsMade / fieldGoalsAttempted ELSE 0.0 END AS fg_pct,
  CASE WHEN threePointersAttempted > 0 THEN threePointersMade / threePointersAttempted ELSE 0.0 END AS fg3_pct,
  CASE WHEN freeThrowsAttempted > 0 THEN freeThrowsMade / freeThrowsAttempted ELSE 0.0 END AS ft_pct,
  CASE WHEN fieldGoalsAttempted > 0 THEN (fieldGoalsMade + 0.5::DOUBLE * threePointersMade) / fieldGoalsAttempted ELSE 0.0 END AS efg_pct,
  CASE WHEN 2.0::DOUBLE * (fieldGoalsAttempted + 0.44::DOUBLE * freeThrowsAttempted) > 0
       THEN teamScore / (2.0::DOUBLE * (fieldGoalsAttempted + 0.44::DOUBLE * freeThrowsAttempted)) ELSE 0.0 END AS ts_pct
FROM team_games
