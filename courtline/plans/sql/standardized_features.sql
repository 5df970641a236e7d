-- Population z of every team-season feature.
WITH features AS ({{team_season_features}}),
long AS (SELECT season, team, feature, value FROM (SELECT season, team,
    Games::DOUBLE AS Games, PTS_per_game, FGA_per_game, FG3A_per_game, pct_3PA, FTA_per_game, pct_FTA, FG_pct, FG3_pct,
    FT_pct, eFG_pct, TS_pct, REB_per_game, OREB_per_game, DREB_per_game, AST_per_game, TOV_per_game, AST_to_TOV,
    STL_per_game, BLK_per_game, pace_proxy, plus_minus_avg FROM features)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (Games, PTS_per_game, FGA_per_game, FG3A_per_game, pct_3PA, FTA_per_game,
    pct_FTA, FG_pct, FG3_pct, FT_pct, eFG_pct, TS_pct, REB_per_game, OREB_per_game, DREB_per_game, AST_per_game,
    TOV_per_game, AST_to_TOV, STL_per_game, BLK_per_game, pace_proxy, plus_minus_avg))),
s AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS std, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature)
SELECT l.season, l.team, l.feature, l.value,
  CASE WHEN l.value IS NULL THEN NULL WHEN s.lo = s.hi THEN 0.0 ELSE (l.value - s.mean) / s.std END AS z
FROM long l JOIN s USING (feature)
