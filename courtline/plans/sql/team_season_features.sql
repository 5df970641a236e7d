-- Team-season features: totals per (season, team) and ratios of those totals.
WITH clean AS ({{clean_team_games}}),
{{_features_body}}