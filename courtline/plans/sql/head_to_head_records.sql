-- Record of each code against each opponent code per season.
SELECT season, player_team_abbr, opponent_team_abbr, count(*) AS games, sum(win) AS wins, avg(plus_minus) AS avg_plus_minus
FROM ({{clean_team_games}}) WHERE season IS NOT NULL
GROUP BY season, player_team_abbr, opponent_team_abbr
