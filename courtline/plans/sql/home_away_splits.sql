-- Home and away records per season and team, both sides of every game.
SELECT season, player_team_abbr AS team, CASE WHEN home = 1 THEN 'home' ELSE 'away' END AS venue,
  count(*) AS games, coalesce(sum(win), 0)::BIGINT AS wins, avg(team_score) AS avg_points, avg(plus_minus) AS avg_margin
FROM ({{_clean_team_by_side}})
WHERE season IS NOT NULL AND home IN (0, 1)
GROUP BY season, player_team_abbr, CASE WHEN home = 1 THEN 'home' ELSE 'away' END
