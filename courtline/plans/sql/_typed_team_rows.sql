-- Team feed rows renamed to snake case, with game_date and num_minutes parsed.
SELECT gameId AS game_id,
  CASE WHEN regexp_full_match(d_txt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(d_txt, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(d_txt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(d_txt, '%Y-%m-%d')
       WHEN regexp_full_match(d_txt, '\d{2}/\d{2}/\d{4}') THEN try_strptime(d_txt, '%m/%d/%Y') END AS game_date,
  teamCity AS team_city, teamName AS team_name, teamId AS team_id,
  opponentTeamCity AS opponent_team_city, opponentTeamName AS opponent_team_name, opponentTeamId AS opponent_team_id,
  home, win, gameLabel AS game_label, gameSubLabel AS game_sub_label,
  teamScore AS team_score, opponentScore AS opponent_score,
  fieldGoalsMade AS field_goals_made, fieldGoalsAttempted AS field_goals_attempted,
  threePointersMade AS three_pointers_made, threePointersAttempted AS three_pointers_attempted,
  freeThrowsMade AS free_throws_made, freeThrowsAttempted AS free_throws_attempted,
  reb, oreb, dreb, ast, tov, stl, blk, plusMinus AS plus_minus,
  CASE WHEN regexp_full_match(m_txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(m_txt AS DOUBLE) END AS num_minutes,
  loadedAt AS loaded_at, sourceFile AS source_file, sourceRow AS source_row
FROM (
  SELECT *, regexp_replace(gameDate, '^\s+|\s+$', '', 'g') AS d_txt,
            regexp_replace(numMinutes, '^\s+|\s+$', '', 'g') AS m_txt
  FROM team_games
)
