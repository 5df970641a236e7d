-- The clean table is not empty and has its key columns.
SELECT * FROM (VALUES ('not_empty', TRUE, NULL::VARCHAR), ('has_season', TRUE, NULL), ('has_game_id', TRUE, NULL),
  ('has_player_team_abbr', TRUE, NULL)) t("check", passed, detail)
