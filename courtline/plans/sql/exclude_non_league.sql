-- Team rows kept after dropping games against non-league nicknames.
SELECT sourceFile AS source_file, sourceRow AS source_row, teamName AS team_name, opponentTeamName AS opponent_team_name
FROM team_games
WHERE coalesce(lower(teamName) NOT IN ('braves', 'royals', 'nationals', 'blackhawks', 'zephyrs', 'packers'), TRUE)
  AND coalesce(lower(opponentTeamName) NOT IN ('braves', 'royals', 'nationals', 'blackhawks', 'zephyrs', 'packers'), TRUE)
