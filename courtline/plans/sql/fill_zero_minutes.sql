-- Every player row with minutes coerced and idle players' missing counts filled.
SELECT source_file, source_row, "min" AS minutes, pts, reb, ast, stl, blk, tov, fgm, fga, fg3m, fg3a, ftm, fta, plus_minus
FROM ({{_typed_player_rows}})
