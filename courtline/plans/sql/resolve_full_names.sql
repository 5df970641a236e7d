-- Distinct raw sides of the team feed, resolved with the full-name tier first.
WITH pairs AS (
  SELECT teamName AS raw_name, teamCity AS raw_city FROM team_games
  UNION SELECT opponentTeamName, opponentTeamCity FROM team_games),
base AS ({{_resolve_pairs}}),
full_tier AS (SELECT lookupKey, min_by(abbr, entryId) AS abbr FROM team_lookup WHERE tier = 'full' GROUP BY lookupKey)
SELECT b.raw_name, b.raw_city, coalesce(f.abbr, b.team_abbr) AS team_abbr,
  CASE WHEN f.abbr IS NOT NULL THEN 'full' ELSE b.tier_used END AS tier_used
FROM base b
LEFT JOIN full_tier f ON f.lookupKey = lower(regexp_replace(coalesce(b.raw_city, ''), '^\s+|\s+$', '', 'g'))
  || ' ' || lower(regexp_replace(coalesce(b.raw_name, ''), '^\s+|\s+$', '', 'g'))
