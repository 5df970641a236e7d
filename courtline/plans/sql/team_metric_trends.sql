-- Per team and key metric: first and last values, their difference and the slope of the last five.
WITH features AS ({{team_season_features}}),
long AS (SELECT *, row_number() OVER (PARTITION BY team, metric ORDER BY season DESC) AS r
         FROM ({{_key_metrics_long}}) WHERE value IS NOT NULL)
SELECT team, metric, last_value - first_value AS yoy_delta, slope, first_value, last_value, seasons_count FROM (
  SELECT team, metric, arg_min(value, season) AS first_value, arg_max(value, season) AS last_value,
    count(*) AS seasons_count,
    regr_slope(CASE WHEN r <= 5 THEN value END, CASE WHEN r <= 5 THEN -r::DOUBLE END) AS slope
  FROM long GROUP BY team, metric) WHERE seasons_count >= 2
