"""Plan properties: no Python in the hot path, shuffle-free star join, stable results."""

from pyspark.sql import functions as F

from courtline.operators.dedup import keep_first, keep_first_counted
from courtline.operators.teams import TeamLookup, resolve_both_sides
from courtline.plans.cleaning import clean_team_table
from courtline.plans.season import season_features

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_cleaning_or_features(spark, sf001):
    for df in (clean_team_table(spark, sf001), season_features(spark, sf001)):
        plan = _plan(df)
        assert not any(n in plan for n in PYTHON_NODES), plan


def test_features_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(season_features(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "team_games" in line][0]
    for unused in ("gameLabel", "gameSubLabel", "teamId", "opponentScore", "numMinutes"):
        assert unused not in scan, scan


def test_keep_first_is_stable_under_repartitioning(spark, odd):
    raw = spark.read.parquet(f"{odd}/team_games.parquet")
    order = ["loadedAt", "sourceFile", "sourceRow"]
    cols = ["gameId", "sourceFile", "sourceRow", "teamScore"]
    a = keep_first_counted(raw.repartition(1), ["gameId"], order, "n").select(*cols, "n")
    b = keep_first_counted(raw.repartition(16, "sourceRow"), ["gameId"], order, "n").select(*cols, "n")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == raw.select("gameId").distinct().count()


def test_resolution_keeps_row_count(spark, odd):
    t = spark.read.parquet(f"{odd}/team_games.parquet").select(
        F.col("teamName").alias("team_name"), F.col("teamCity").alias("team_city"),
        F.col("opponentTeamName").alias("opponent_team_name"), F.col("opponentTeamCity").alias("opponent_team_city"))
    lookup = spark.read.parquet(f"{odd}/team_lookup.parquet")
    # Repeat every lookup entry: resolution must still not multiply rows.
    doubled = lookup.unionByName(lookup.withColumn("entryId", F.col("entryId") + 1000))
    out = resolve_both_sides(t, TeamLookup.from_table(doubled))
    assert out.count() == t.count()
    assert out.where(F.col("player_team_abbr").isNull()).count() == 0


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    # A hot group: most rows share the null key; the rest are unique keys.
    hot = [(None, i, i * 10) for i in range(3000)]
    rest = [(i, 5000 + i, i) for i in range(500)]
    df = spark.createDataFrame(hot + rest, "k long, ord long, v long").repartition(8, "v")
    for out, step in ((keep_first(df, ["k"], ["ord"]), "WindowGroupLimit"), (keep_first_counted(df, ["k"], ["ord"], "n"), "partial_min_by")):
        plan = _plan(out)
        assert step in plan[plan.index("Exchange"):], plan
        got = {r["k"]: r["ord"] for r in out.collect()}
        assert got == {None: 0, **{i: 5000 + i for i in range(500)}}
    assert {r["n"] for r in out.collect()} == {3000, 1}
