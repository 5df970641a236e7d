t AS (
  SELECT season, player_team_abbr AS team, count(DISTINCT game_id) AS g_raw,
    coalesce(sum(team_score), 0)::DOUBLE AS PTS,
    coalesce(sum(field_goals_made), 0)::DOUBLE AS FGM, coalesce(sum(field_goals_attempted), 0)::DOUBLE AS FGA,
    coalesce(sum(three_pointers_made), 0)::DOUBLE AS FG3M, coalesce(sum(three_pointers_attempted), 0)::DOUBLE AS FG3A,
    coalesce(sum(free_throws_made), 0)::DOUBLE AS FTM, coalesce(sum(free_throws_attempted), 0)::DOUBLE AS FTA,
    coalesce(sum(reb), 0)::DOUBLE AS REB, coalesce(sum(oreb), 0)::DOUBLE AS OREB, coalesce(sum(dreb), 0)::DOUBLE AS DREB,
    coalesce(sum(ast), 0)::DOUBLE AS AST, coalesce(sum(tov), 0)::DOUBLE AS TOV,
    coalesce(sum(stl), 0)::DOUBLE AS STL, coalesce(sum(blk), 0)::DOUBLE AS BLK,
    avg(plus_minus) AS plus_minus_avg
  FROM clean WHERE season IS NOT NULL AND player_team_abbr IS NOT NULL
  GROUP BY season, player_team_abbr
)
SELECT season, team, g_raw::BIGINT AS Games,
  PTS / greatest(g_raw, 1) AS PTS_per_game,
  FGA / greatest(g_raw, 1) AS FGA_per_game,
  FG3A / greatest(g_raw, 1) AS FG3A_per_game,
  coalesce(FG3A / nullif(FGA, 0), 0.0) AS pct_3PA,
  FTA / greatest(g_raw, 1) AS FTA_per_game,
  coalesce(FTA / nullif(FGA, 0), 0.0) AS pct_FTA,
  coalesce(FGM / nullif(FGA, 0), 0.0) AS FG_pct,
  coalesce(FG3M / nullif(FG3A, 0), 0.0) AS FG3_pct,
  coalesce(FTM / nullif(FTA, 0), 0.0) AS FT_pct,
  coalesce((FGM + 0.5::DOUBLE * FG3M) / nullif(FGA, 0), 0.0) AS eFG_pct,
  coalesce(PTS / nullif(2.0::DOUBLE * (FGA + 0.44::DOUBLE * FTA), 0), 0.0) AS TS_pct,
  REB / greatest(g_raw, 1) AS REB_per_game,
  OREB / greatest(g_raw, 1) AS OREB_per_game,
  DREB / greatest(g_raw, 1) AS DREB_per_game,
  AST / greatest(g_raw, 1) AS AST_per_game,
  TOV / greatest(g_raw, 1) AS TOV_per_game,
  coalesce(AST / nullif(TOV, 0), 0.0) AS AST_to_TOV,
  STL / greatest(g_raw, 1) AS STL_per_game,
  BLK / greatest(g_raw, 1) AS BLK_per_game,
  FGA / greatest(g_raw, 1) AS pace_proxy,
  plus_minus_avg
FROM t
