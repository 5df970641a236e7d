-- Share of team-season rows with every key metric present.
SELECT count(*) AS rows,
  count(*) FILTER (WHERE TS_pct IS NOT NULL AND eFG_pct IS NOT NULL AND pace_proxy IS NOT NULL AND REB_per_game IS NOT NULL
    AND OREB_per_game IS NOT NULL AND AST_to_TOV IS NOT NULL AND STL_per_game IS NOT NULL AND BLK_per_game IS NOT NULL) AS complete_rows,
  100.0::DOUBLE * complete_rows / nullif(rows, 0) AS pct_complete
FROM ({{team_season_features}})
