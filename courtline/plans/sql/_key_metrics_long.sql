SELECT season, team, metric, value FROM features
UNPIVOT (value FOR metric IN (TS_pct, eFG_pct, pace_proxy, REB_per_game, OREB_per_game, AST_to_TOV, STL_per_game, BLK_per_game))
