-- Distinct minute texts per feed with their numeric value and row counts.
SELECT feed, raw_minutes,
  CASE WHEN regexp_full_match(regexp_replace(raw_minutes, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN CAST(regexp_replace(raw_minutes, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS minutes,
  count(*) AS rows
FROM (SELECT 'team' AS feed, numMinutes AS raw_minutes FROM team_games
      UNION ALL SELECT 'player', "min" FROM player_games)
GROUP BY feed, raw_minutes
