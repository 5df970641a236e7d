-- Clean-table sides that resolved to UNKNOWN, by stored name and city.
WITH clean AS ({{clean_team_games}})
SELECT raw_name, raw_city, count(*) AS rows FROM (
  SELECT team_name AS raw_name, team_city AS raw_city, player_team_abbr AS code FROM clean
  UNION ALL SELECT opponent_team_name, opponent_team_city, opponent_team_abbr FROM clean)
WHERE code = 'UNKNOWN' GROUP BY raw_name, raw_city
