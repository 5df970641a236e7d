-- A correct clean table has no mismatching derived metric.
WITH n AS (SELECT count(*) AS c FROM ({{clean_team_games}}))
SELECT metric, c AS rows_checked, 0::BIGINT AS mismatches
FROM n, (VALUES ('fg_pct'), ('fg3_pct'), ('ft_pct'), ('efg_pct'), ('ts_pct'),
  ('field_goals_made_per36'), ('field_goals_attempted_per36'), ('three_pointers_made_per36'),
  ('three_pointers_attempted_per36'), ('free_throws_made_per36'), ('free_throws_attempted_per36'),
  ('team_score_per36')) m(metric)
