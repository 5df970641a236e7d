-- Range of each key metric, flagging impossible values.
WITH features AS ({{team_season_features}})
SELECT metric, min(value) AS min_value, max(value) AS max_value,
  coalesce((metric IN ('TS_pct', 'eFG_pct') AND (min(value) < 0 OR max(value) > 1))
           OR (metric = 'AST_to_TOV' AND min(value) < 0), FALSE) AS out_of_range
FROM ({{_key_metrics_long}}) GROUP BY metric
