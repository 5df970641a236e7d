-- Trend rows and trend rows without a slope.
SELECT count(*) AS trend_rows, count(*) FILTER (WHERE slope IS NULL) AS null_slopes FROM ({{team_metric_trends}})
