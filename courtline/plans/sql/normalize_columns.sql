-- Each feed header with its 1-based position and snake-case clean name.
SELECT table_name, position, source_name,
  lower(CASE WHEN regexp_matches(s, '^[A-Z]') THEN substr(regexp_replace(s, '([A-Z])', '_\1', 'g'), 2)
             ELSE regexp_replace(s, '([A-Z])', '_\1', 'g') END) AS clean_name
FROM (
  SELECT table_name, CAST(column_index AS INTEGER) AS position, column_name AS source_name,
    replace(replace(replace(replace(replace(trim(column_name), '%', '_pct'), '/', '_'), '-', '_'), '3PM', 'fg3m'), '3PA', 'fg3a') AS s
  FROM duckdb_columns() WHERE table_name IN ('team_games', 'player_games'))
