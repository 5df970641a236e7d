-- The clean team table: keep-first per game id in delivery order, then exclusion,
-- season, team codes, shooting percentages, per-36 rates and the empty-name player id.
WITH typed AS ({{_typed_team_rows}}),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY loaded_at, source_file, source_row) AS rn
    FROM typed) WHERE rn = 1
),
f AS (
  SELECT *,
    lower(regexp_replace(coalesce(team_name, ''), '^\s+|\s+$', '', 'g')) AS own_n,
    lower(regexp_replace(coalesce(team_city, ''), '^\s+|\s+$', '', 'g')) AS own_c,
    lower(regexp_replace(coalesce(opponent_team_name, ''), '^\s+|\s+$', '', 'g')) AS opp_n,
    lower(regexp_replace(coalesce(opponent_team_city, ''), '^\s+|\s+$', '', 'g')) AS opp_c,
    CASE WHEN month(game_date) >= 8 THEN year(game_date) ELSE year(game_date) - 1 END AS sy
  FROM kept
  WHERE coalesce(lower(team_name) NOT IN ('braves', 'royals', 'nationals', 'blackhawks', 'zephyrs', 'packers'), TRUE)
    AND coalesce(lower(opponent_team_name) NOT IN ('braves', 'royals', 'nationals', 'blackhawks', 'zephyrs', 'packers'), TRUE)
),
sides AS (SELECT DISTINCT own_n AS n, own_c AS c FROM f UNION SELECT DISTINCT opp_n, opp_c FROM f),
codes AS ({{_side_codes}})
SELECT f.game_id, f.game_date,
  CAST(f.sy AS VARCHAR) || '-' || CAST(f.sy + 1 AS VARCHAR) AS season,
  f.team_city, f.team_name, f.team_id, f.opponent_team_city, f.opponent_team_name, f.opponent_team_id,
  f.home, f.win, f.game_label, f.game_sub_label, f.team_score, f.opponent_score,
  f.field_goals_made, f.field_goals_attempted, f.three_pointers_made, f.three_pointers_attempted,
  f.free_throws_made, f.free_throws_attempted, f.reb, f.oreb, f.dreb, f.ast, f.tov, f.stl, f.blk,
  f.plus_minus, f.num_minutes, f.loaded_at, f.source_file, f.source_row,
  own.code AS player_team_abbr, opp.code AS opponent_team_abbr,
  CASE WHEN f.field_goals_attempted > 0 THEN f.field_goals_made / f.field_goals_attempted ELSE 0.0 END AS fg_pct,
  CASE WHEN f.three_pointers_attempted > 0 THEN f.three_pointers_made / f.three_pointers_attempted ELSE 0.0 END AS fg3_pct,
  CASE WHEN f.free_throws_attempted > 0 THEN f.free_throws_made / f.free_throws_attempted ELSE 0.0 END AS ft_pct,
  CASE WHEN f.field_goals_attempted > 0 THEN (f.field_goals_made + 0.5::DOUBLE * f.three_pointers_made) / f.field_goals_attempted ELSE 0.0 END AS efg_pct,
  CASE WHEN 2.0::DOUBLE * (f.field_goals_attempted + 0.44::DOUBLE * f.free_throws_attempted) > 0
       THEN f.team_score / (2.0::DOUBLE * (f.field_goals_attempted + 0.44::DOUBLE * f.free_throws_attempted)) ELSE 0.0 END AS ts_pct,
  CASE WHEN f.num_minutes IS NULL OR f.num_minutes = 0 OR f.field_goals_made IS NULL THEN 0.0 ELSE f.field_goals_made * 36.0::DOUBLE / f.num_minutes END AS field_goals_made_per36,
  CASE WHEN f.num_minutes IS NULL OR f.num_minutes = 0 OR f.field_goals_attempted IS NULL THEN 0.0 ELSE f.field_goals_attempted * 36.0::DOUBLE / f.num_minutes END AS field_goals_attempted_per36,
  CASE WHEN f.num_minutes IS NULL OR f.num_minutes = 0 OR f.three_pointers_made IS NULL THEN 0.0 ELSE f.three_pointers_made * 36.0::DOUBLE / f.num_minutes END AS three_pointers_made_per36,
  CASE WHEN f.num_minutes IS NULL OR f.num_minutes = 0 OR f.three_pointers_attempted IS NULL THEN 0.0 ELSE f.three_pointers_attempted * 36.0::DOUBLE / f.num_minutes END AS three_pointers_attempted_per36,
  CASE WHEN f.num_minutes IS NULL OR f.num_minutes = 0 OR f.free_throws_made IS NULL THEN 0.0 ELSE f.free_throws_made * 36.0::DOUBLE / f.num_minutes END AS free_throws_made_per36,
  CASE WHEN f.num_minutes IS NULL OR f.num_minutes = 0 OR f.free_throws_attempted IS NULL THEN 0.0 ELSE f.free_throws_attempted * 36.0::DOUBLE / f.num_minutes END AS free_throws_attempted_per36,
  CASE WHEN f.num_minutes IS NULL OR f.num_minutes = 0 OR f.team_score IS NULL THEN 0.0 ELSE f.team_score * 36.0::DOUBLE / f.num_minutes END AS team_score_per36,
  ('0x' || substring(md5(''), 1, 15))::BIGINT AS player_id
FROM f
JOIN codes own ON own.n = f.own_n AND own.c = f.own_c
JOIN codes opp ON opp.n = f.opp_n AND opp.c = f.opp_c
