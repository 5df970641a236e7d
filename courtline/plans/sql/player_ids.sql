-- Distinct normalised player names, their ids and row counts.
SELECT name_key, ('0x' || substring(md5(name_key), 1, 15))::BIGINT AS player_id, count(*) AS rows
FROM (SELECT lower(regexp_replace(coalesce(playerName, ''), '^\s+|\s+$', '', 'g')) AS name_key FROM player_games)
GROUP BY name_key
