"""A delivery gives the same rows as CSV and as workbooks, with and without game ids."""

import csv
import random

import pytest
from pyspark.sql import types as T

from courtline.__main__ import main
from courtline.operators.teams import TeamLookup
from courtline.plans.cleaning import EmptyCleanTable, clean_delivered_files, clean_team_rows
from courtline.sources.buckets import published_table
from courtline.sources.feeds import TEAM_GAMES_SCHEMA, FeedTables

SMALL = T.StructType([f for f in TEAM_GAMES_SCHEMA if f.name in ("gameId", "gameDate", "teamName", "teamScore")])


def test_files_are_cleaned_like_the_table(spark, sf001, tmp_path):
    tables = FeedTables(spark, sf001)
    lookup = TeamLookup.from_table(tables.team_lookup)
    folder = str(tmp_path / "in")
    tables.team_games.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(folder)
    main(["clean_delivery", folder, "--lookup", f"{sf001}/team_lookup.parquet", "--out", str(tmp_path / "out")])
    want = clean_team_rows(tables.team_games, lookup)
    got = published_table(spark, str(tmp_path / "out"), "clean_team_games")
    assert set(got.columns) == set(want.columns)
    got = got.select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    (copy,) = (tmp_path / "out").glob("build-*/csv/clean_team_games")
    assert spark.read.option("header", True).csv(str(copy)).columns == want.columns
    with pytest.raises(EmptyCleanTable):
        (tmp_path / "none").mkdir()
        clean_delivered_files(spark, str(tmp_path / "none"), lookup)


def test_rows_without_ids_all_stay(spark, sf001):
    tables = FeedTables(spark, sf001)
    lookup = TeamLookup.from_table(tables.team_lookup)
    # Made-up games: a repeat in other spellings, the other side of the game, and one without a date.
    names = "gameDate string, teamCity string, teamName string, opponentTeamCity string, opponentTeamName string"
    raw = spark.createDataFrame([
        ("2023-01-02", "Thornfield", "Undertow", "Silverton", "Tritons"), ("01/02/2023", "Thornfield", " undertow ", "Silverton", "TRITONS"),
        ("2023-01-02", "Silverton", "Tritons", "Thornfield", "Undertow"), (None, "Thornfield", "Undertow", "Silverton", "Tritons")], names)
    ids = [r["game_id"] for r in clean_team_rows(raw, lookup).collect()]
    assert len(ids) == 4 and ids[0] == ids[1] and len(set(ids)) == 3 and min(ids) >= 0
