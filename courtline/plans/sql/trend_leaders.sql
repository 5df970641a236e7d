-- Per key metric, five largest and five smallest deltas, ties by team.
WITH trends AS ({{team_metric_trends}})
SELECT team, metric, yoy_delta, slope, first_value, last_value, seasons_count, category FROM (
  SELECT *, 'Top Improvers' AS category, row_number() OVER (PARTITION BY metric ORDER BY yoy_delta DESC, team) AS k FROM trends
  UNION ALL
  SELECT *, 'Top Decliners', row_number() OVER (PARTITION BY metric ORDER BY yoy_delta ASC, team) FROM trends)
WHERE k <= 5
