-- Top ten scorers per season by points per game, ties by person id.
SELECT season, rank, person_id, games, pts_per_game FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY pts_per_game DESC, person_id) AS INTEGER) AS rank
  FROM ({{player_season_totals}})) WHERE rank <= 10
