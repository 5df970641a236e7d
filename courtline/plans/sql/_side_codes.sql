-- Code of every distinct normalised (n, c) side: name tier, unambiguous city, first alias, else UNKNOWN.
SELECT s.n, s.c,
  coalesce(
    (SELECT min_by(abbr, entryId) FROM team_lookup WHERE tier = 'name' AND lookupKey = s.n),
    (SELECT min_by(abbr, entryId) FROM team_lookup WHERE tier = 'city' AND abbr IS NOT NULL AND lookupKey = s.c),
    (SELECT min_by(abbr, priority::BIGINT * 1000000000 + entryId) FROM team_lookup
      WHERE tier = 'alias' AND (contains(s.n, lookupKey) OR contains(s.c, lookupKey))),
    'UNKNOWN') AS code
FROM sides s
