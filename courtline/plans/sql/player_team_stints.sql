-- Consecutive runs of a player's games with one team code.
WITH g AS (
  SELECT person_id, game_id, game_date, player_team_abbr AS team,
    CASE WHEN lag(player_team_abbr) OVER (PARTITION BY person_id ORDER BY game_date, game_id NULLS FIRST) IS NOT DISTINCT FROM player_team_abbr
         THEN 0 ELSE 1 END AS new_stint
  FROM ({{clean_player_games}}) WHERE person_id IS NOT NULL AND game_date IS NOT NULL),
s AS (
  SELECT *, CAST(sum(new_stint) OVER (PARTITION BY person_id ORDER BY game_date, game_id NULLS FIRST
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS stint
  FROM g)
SELECT person_id, stint, min(team) AS team, min(game_date) AS first_game_date, max(game_date) AS last_game_date,
  count(*) AS games
FROM s GROUP BY person_id, stint
