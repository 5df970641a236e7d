"""Hand-computed cases for each cleaning and metric rule."""

import pytest
from pyspark.sql import functions as F

from courtline.functions.names import clean_names, snake_case
from courtline.functions.parsing import coerce_number, parse_game_date, season_label
from courtline.functions.rates import guarded_ratio, per36
from courtline.operators.dedup import keep_first_counted
from courtline.operators.filters import exclude_non_league, fill_zero_minutes
from courtline.operators.teams import TeamLookup, resolve_team


def test_snake_case():
    assert snake_case("teamName") == "team_name"
    assert snake_case("3PA") == "fg3a"
    assert snake_case("FG%") == "f_g_pct"
    assert snake_case("Team Name") == "team _name"
    assert snake_case(" numMinutes ") == "num_minutes"
    assert snake_case("fg3m") == "fg3m"
    with pytest.raises(ValueError):
        clean_names(["teamName", "team_name"])


def test_parse_dates_and_seasons(spark):
    rows = [("2023-07-31",), ("2023-08-01",), (" 2023-08-01 19:30:00 ",), ("08/01/2023",),
            ("2023-02-30",), ("0000-00-00",), ("2099-13-45",), ("TBD",), ("",), (None,),
            ("2023-02-28 24:00:00",), ("2023-8-1",)]
    df = spark.createDataFrame(rows, "d string").select(
        "d", parse_game_date(F.col("d")).alias("t")).withColumn("s", season_label(F.col("t")))
    got = {r["d"]: (str(r["t"]) if r["t"] else None, r["s"]) for r in df.collect()}
    assert got["2023-07-31"] == ("2023-07-31 00:00:00", "2022-2023")
    assert got["2023-08-01"] == ("2023-08-01 00:00:00", "2023-2024")
    assert got[" 2023-08-01 19:30:00 "] == ("2023-08-01 19:30:00", "2023-2024")
    assert got["08/01/2023"] == ("2023-08-01 00:00:00", "2023-2024")
    for bad in ("2023-02-30", "0000-00-00", "2099-13-45", "TBD", "", None, "2023-02-28 24:00:00", "2023-8-1"):
        assert got[bad] == (None, None), bad


def test_coerce_minutes(spark):
    df = spark.createDataFrame([(" 12 ",), ("31.4",), ("12:30",), ("x",), ("",), (None,), ("-3",), ("1.",)], "m string")
    got = [r[0] for r in df.select(coerce_number(F.col("m"))).collect()]
    assert got == [12.0, 31.4, None, None, None, None, -3.0, None]


def test_fill_zero_minutes(spark):
    df = spark.createDataFrame([(0.0, None), (None, None), (12.0, None), (None, 5.0)], "min double, pts double")
    got = [r["pts"] for r in fill_zero_minutes(df, columns=["pts"]).collect()]
    assert got == [0.0, 0.0, None, 5.0]


def test_guarded_ratio_and_per36(spark):
    df = spark.createDataFrame([(4.0, 8.0), (0.0, 0.0), (4.0, None), (None, 8.0), (3.0, -1.0)], "m double, a double")
    assert [r[0] for r in df.select(guarded_ratio(F.col("m"), F.col("a"))).collect()] == [0.5, 0.0, 0.0, None, 0.0]
    p = spark.createDataFrame([(100.0, 240.0), (100.0, 0.0), (100.0, None), (None, 240.0)], "x double, m double")
    assert [r[0] for r in p.select(per36(F.col("x"), F.col("m"))).collect()] == [15.0, 0.0, 0.0, 0.0]


def test_keep_first_runs_before_exclusion(spark):
    # Made-up rows: the first delivered side of game 1 is a non-league team.
    df = spark.createDataFrame(
        [(1, "Royals", "Celtics", 1), (1, "Lakers", "Celtics", 2), (None, "A", "B", 3), (None, "C", "D", 4)],
        "game_id long, team_name string, opponent_team_name string, source_row long")
    kept = keep_first_counted(df, ["game_id"], ["source_row"], "n")
    got = sorted(((r["game_id"], r["team_name"], r["n"]) for r in kept.collect()), key=repr)
    assert got == sorted([(1, "Royals", 2), (None, "A", 2)], key=repr)
    assert exclude_non_league(kept).where("game_id = 1").count() == 0


def test_exclusion_is_untrimmed_and_null_safe(spark):
    df = spark.createDataFrame([("Royals", "x"), (" Royals", "x"), (None, "x"), ("x", "PACKERS")],
                               "team_name string, opponent_team_name string")
    assert [r[0] for r in exclude_non_league(df).collect()] == [" Royals", None]


def test_resolution_tiers(spark):
    lookup = spark.createDataFrame([
        (1, "full", "new jersey nets", "NJN", 0), (2, "name", "nets", "BKN", 0),
        (3, "city", "charlotte", "CHA", 0), (4, "alias", "sixers", "PHI", 1),
        (5, "city", "los angeles", None, 0), (6, "name", "packers", "UNKNOWN", 0),
        (7, "city", "chicago", "CHI", 0), (8, "alias", "six", "SIX", 2),
    ], "entryId long, tier string, lookupKey string, abbr string, priority int")
    lk = TeamLookup.from_table(lookup)
    sides = spark.createDataFrame([
        ("Nets", "New Jersey"), ("Bobcats", "Charlotte"), ("Sixers", None), ("Stars", "Los Angeles"),
        ("Packers", "Chicago"), (" NETS\t", None), (None, None)], "n string, c string")
    got = {(r["n"], r["c"]): (r["code"], r["tier"]) for r in
           resolve_team(sides, "n", "c", lk, "code", tier_col="tier").collect()}
    assert got[("Nets", "New Jersey")] == ("BKN", "name")
    assert got[("Bobcats", "Charlotte")] == ("CHA", "city")
    assert got[("Sixers", None)] == ("PHI", "alias")
    assert got[("Stars", "Los Angeles")] == ("UNKNOWN", "none")
    assert got[("Packers", "Chicago")] == ("UNKNOWN", "name")
    assert got[(" NETS\t", None)] == ("BKN", "name")
    assert got[(None, None)] == ("UNKNOWN", "none")
    full = resolve_team(sides, "n", "c", lk, "code", tier_col="tier", use_full_name=True)
    assert full.where("n = 'Nets'").first()["code"] == "NJN"


def test_explicit_renames_and_numeric_coercion(spark):
    from courtline.functions.names import normalize_columns
    from courtline.functions.parsing import coerce_numeric

    df = spark.createDataFrame([("12", " 7.5 ", "x", "Comets", "0042")],
                               "PTS string, `FG%` string, AST string, teamName string, personId string")
    out = coerce_numeric(normalize_columns(df, renames={"FG%": "fg_pct", "PTS": "pts"}))
    assert out.columns == ["pts", "fg_pct", "a_s_t", "team_name", "person_id"]
    assert tuple(out.first()) == (12.0, 7.5, None, "Comets", "0042")


def test_csv_feed_reader(spark, sf001, tmp_path):
    from courtline.sources.feeds import read_feed_csv, read_table
    from courtline.sources.sinks import write_csv

    feed = read_table(spark, sf001, "team_games")
    write_csv(feed, str(tmp_path / "csv"))
    back = read_feed_csv(spark, str(tmp_path / "csv"), "team_games")
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0


def test_aliases_are_tried_in_order_and_empty_keys_match_all(spark):
    entries = [(1, "alias", "hawk", "LAST", None), (2, "alias", "hawk", "TWO", 2), (3, "alias", "night", "ONE", 1),
               (4, "name", "comets", "COM", 0), (5, "city", "harlow bay", None, 0)]
    schema = "entryId long, tier string, lookupKey string, abbr string, priority int"
    teams = spark.createDataFrame([("Night Hawks", None), ("Hawks", "Harlow Bay"), (" COMETS ", None), (None, None)], "name string, city string")

    def codes(rows):
        lookup = TeamLookup.from_table(spark.createDataFrame(rows, schema))
        return {r["name"]: r["code"] for r in resolve_team(teams, "name", "city", lookup, "code").collect()}

    assert codes(entries) == {"Night Hawks": "ONE", "Hawks": "TWO", " COMETS ": "COM", None: "UNKNOWN"}
    assert codes([e for e in entries if e[0] != 2])["Hawks"] == "LAST"
    assert codes([*entries, (6, "alias", "", "ANY", 9)])[None] == "ANY"
    assert codes([]) == dict.fromkeys(("Night Hawks", "Hawks", " COMETS ", None), "UNKNOWN")
