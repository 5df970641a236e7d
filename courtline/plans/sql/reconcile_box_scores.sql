WITH team AS (
  SELECT * FROM team_games WHERE gameId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gameId, home ORDER BY loadedAt, sourceFile, sourceRow) = 1
), player AS (
  SELECT * FROM player_games WHERE gameId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY personId, gameId ORDER BY loadedAt, sourceFile, sourceRow) = 1
), players AS (
  SELECT gameId, home, count(*) AS players,
         sum(pts) AS pts,
         sum(fgm) AS fgm,
         sum(fga) AS fga,
         sum(fg3m) AS fg3m,
         sum(fg3a) AS fg3a,
         sum(ftm) AS ftm,
         sum(fta) AS fta,
         sum(reb) AS reb,
         sum(ast) AS ast,
         sum(tov) AS tov,
         sum(stl) AS stl,
         sum(blk) AS blk
  FROM player GROUP BY gameId, home
)
SELECT coalesce(t.gameId, p.gameId) AS game_id, coalesce(t.home, p.home) AS home,
       t.gameId IS NOT NULL AS has_team_row, coalesce(p.players, 0) AS players,
       p.pts - t.teamScore AS pts_diff,
       p.fgm - t.fieldGoalsMade AS fgm_diff,
       p.fga - t.fieldGoalsAttempted AS fga_diff,
       p.fg3m - t.threePointersMade AS fg3m_diff,
       p.fg3a - t.threePointersAttempted AS fg3a_diff,
       p.ftm - t.freeThrowsMade AS ftm_diff,
       p.fta - t.freeThrowsAttempted AS fta_diff,
       p.reb - t.reb AS reb_diff,
       p.ast - t.ast AS ast_diff,
       p.tov - t.tov AS tov_diff,
       p.stl - t.stl AS stl_diff,
       p.blk - t.blk AS blk_diff
FROM team t FULL JOIN players p ON t.gameId = p.gameId AND t.home = p.home
