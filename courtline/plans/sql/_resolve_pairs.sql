SELECT p.raw_name, p.raw_city,
  coalesce(nm.abbr, ct.abbr, al.abbr, 'UNKNOWN') AS team_abbr,
  CASE WHEN nm.abbr IS NOT NULL THEN 'name' WHEN ct.abbr IS NOT NULL THEN 'city'
       WHEN al.abbr IS NOT NULL THEN 'alias' ELSE 'none' END AS tier_used
FROM (SELECT raw_name, raw_city,
        lower(regexp_replace(coalesce(raw_name, ''), '^\s+|\s+$', '', 'g')) AS n,
        lower(regexp_replace(coalesce(raw_city, ''), '^\s+|\s+$', '', 'g')) AS c
      FROM pairs) p
LEFT JOIN (SELECT lookupKey, min_by(abbr, entryId) AS abbr FROM team_lookup WHERE tier = 'name' GROUP BY lookupKey) nm ON nm.lookupKey = p.n
LEFT JOIN (SELECT lookupKey, min_by(abbr, entryId) AS abbr FROM team_lookup WHERE tier = 'city' AND abbr IS NOT NULL GROUP BY lookupKey) ct ON ct.lookupKey = p.c
LEFT JOIN LATERAL (SELECT min_by(abbr, priority::BIGINT * 1000000000 + entryId) AS abbr FROM team_lookup
                   WHERE tier = 'alias' AND (contains(p.n, lookupKey) OR contains(p.c, lookupKey))) al ON TRUE
