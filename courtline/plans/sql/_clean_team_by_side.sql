-- Clean team rows keeping the first row per (game id, own code), codes resolved before keep-first.
WITH typed AS (
  SELECT *,
    lower(regexp_replace(coalesce(team_name, ''), '^\s+|\s+$', '', 'g')) AS own_n,
    lower(regexp_replace(coalesce(team_city, ''), '^\s+|\s+$', '', 'g')) AS own_c
  FROM ({{_typed_team_rows}})),
sides AS (SELECT DISTINCT own_n AS n, own_c AS c FROM typed),
own_codes AS ({{_side_codes}}),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT typed.*, oc.code AS player_team_abbr,
      row_number() OVER (PARTITION BY typed.game_id, oc.code ORDER BY loaded_at, source_file, source_row) AS rn
    FROM typed JOIN own_codes oc ON oc.n = typed.own_n AND oc.c = typed.own_c) WHERE rn = 1)
SELECT *, CAST(sy AS VARCHAR) || '-' || CAST(sy + 1 AS VARCHAR) AS season FROM (
  SELECT *, CASE WHEN month(game_date) >= 8 THEN year(game_date) ELSE year(game_date) - 1 END AS sy FROM kept
  WHERE coalesce(lower(team_name) NOT IN ('braves', 'royals', 'nationals', 'blackhawks', 'zephyrs', 'packers'), TRUE)
    AND coalesce(lower(opponent_team_name) NOT IN ('braves', 'royals', 'nationals', 'blackhawks', 'zephyrs', 'packers'), TRUE))
