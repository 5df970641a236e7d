-- Orphan fact rows and repeated dimension keys.
WITH players AS ({{dim_players}}), teams AS ({{dim_teams}}), games AS ({{dim_games}}), fact AS ({{fact_boxscores}})
SELECT "check", violations, violations = 0 AS passed FROM (
  SELECT 'game_orphans' AS "check", (SELECT count(*) FROM fact WHERE game_id IS NULL OR game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)) AS violations
  UNION ALL SELECT 'player_orphans', (SELECT count(*) FROM fact WHERE player_id IS NULL OR player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL))
  UNION ALL SELECT 'team_orphans', (SELECT count(*) FROM fact WHERE player_team_abbr IS NULL OR player_team_abbr NOT IN (SELECT team_abbr FROM teams WHERE team_abbr IS NOT NULL))
  UNION ALL SELECT 'opponent_orphans', (SELECT count(*) FROM fact WHERE opponent_team_abbr IS NULL OR opponent_team_abbr NOT IN (SELECT team_abbr FROM teams WHERE team_abbr IS NOT NULL))
  UNION ALL SELECT 'dup_player_keys', (SELECT count(*) FROM (SELECT player_id FROM players GROUP BY player_id HAVING count(*) > 1))
  UNION ALL SELECT 'dup_team_keys', (SELECT count(*) FROM (SELECT team_abbr FROM teams GROUP BY team_abbr HAVING count(*) > 1))
  UNION ALL SELECT 'dup_game_keys', (SELECT count(*) FROM (SELECT game_id FROM games GROUP BY game_id HAVING count(*) > 1)))
