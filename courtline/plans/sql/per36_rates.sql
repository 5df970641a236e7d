-- Per-36-minute rates of every team row.
SELECT source_file, source_row, num_minutes AS minutes,
  CASE WHEN num_minutes IS NULL OR num_minutes = 0 OR team_score IS NULL THEN 0.0 ELSE team_score * 36.0::DOUBLE / num_minutes END AS team_score_per36,
  CASE WHEN num_minutes IS NULL OR num_minutes = 0 OR field_goals_made IS NULL THEN 0.0 ELSE field_goals_made * 36.0::DOUBLE / num_minutes END AS field_goals_made_per36,
  CASE WHEN num_minutes IS NULL OR num_minutes = 0 OR field_goals_attempted IS NULL THEN 0.0 ELSE field_goals_attempted * 36.0::DOUBLE / num_minutes END AS field_goals_attempted_per36,
  CASE WHEN num_minutes IS NULL OR num_minutes = 0 OR three_pointers_made IS NULL THEN 0.0 ELSE three_pointers_made * 36.0::DOUBLE / num_minutes END AS three_pointers_made_per36,
  CASE WHEN num_minutes IS NULL OR num_minutes = 0 OR three_pointers_attempted IS NULL THEN 0.0 ELSE three_pointers_attempted * 36.0::DOUBLE / num_minutes END AS three_pointers_attempted_per36,
  CASE WHEN num_minutes IS NULL OR num_minutes = 0 OR free_throws_made IS NULL THEN 0.0 ELSE free_throws_made * 36.0::DOUBLE / num_minutes END AS free_throws_made_per36,
  CASE WHEN num_minutes IS NULL OR num_minutes = 0 OR free_throws_attempted IS NULL THEN 0.0 ELSE free_throws_attempted * 36.0::DOUBLE / num_minutes END AS free_throws_attempted_per36
FROM ({{_typed_team_rows}})
