-- First arrival per (person, game) of the player feed.
SELECT person_id, game_id, source_file, source_row, pts FROM ({{dedup_player_rows}})
