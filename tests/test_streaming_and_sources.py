"""Streaming keep-first survives a stop and restart; workbooks and CSV round-trip exactly."""

import glob
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline.operators.teams import TeamLookup
from courtline.plans.cleaning import clean_team_rows
from courtline.sources.feeds import FeedTables
from courtline.sources.buckets import published_table
from courtline.sources.manifest import classify_files
from courtline.streaming.ingest import stream_clean_team_games, stream_dedup_players


def _land(spark, feed, folder, parts, start=0):
    """Write ``feed`` split by loadedAt into ``parts`` single files, oldest first."""
    micros = F.unix_micros(F.col("loadedAt").cast("timestamp"))
    bounds = feed.select(micros.alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    os.makedirs(folder, exist_ok=True)
    files = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond &= micros > F.lit(int(edges[i]))
        if edges[i + 1] is not None:
            cond &= micros <= F.lit(int(edges[i + 1]))
        stage = f"{folder}-stage-{start + i}"
        feed.where(cond).coalesce(1).write.mode("overwrite").parquet(stage)
        (part,) = glob.glob(f"{stage}/part-*.parquet")
        files.append((f"{folder}/chunk-{start + i:03d}.parquet", part))
    return files


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_restart_matches_batch(spark, sf001, tmp_path):
    t = FeedTables(spark, sf001)
    lookup = TeamLookup.from_table(t.team_lookup)
    landing = str(tmp_path / "landing")
    files = _land(spark, t.team_games, landing, 4)
    for target, part in files[:2]:
        os.replace(part, target)
        time.sleep(0.05)
    out, ck = str(tmp_path / "clean"), str(tmp_path / "ck")
    first = stream_clean_team_games(spark, landing, lookup, out, ck).count()
    for target, part in files[2:]:
        os.replace(part, target)
        time.sleep(0.05)
    final = stream_clean_team_games(spark, landing, lookup, out, ck)
    batch = clean_team_rows(t.team_games, lookup)
    assert 0 < first < final.count()
    assert _rows(final) == _rows(batch)


def test_stream_player_dedup_keeps_first_arrival(spark, sf001, tmp_path):
    p = FeedTables(spark, sf001).player_games
    landing = str(tmp_path / "landing")
    for target, part in _land(spark, p, landing, 3):
        os.replace(part, target)
        time.sleep(0.05)
    got = stream_dedup_players(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert got.count() == p.select("personId", "gameId").distinct().count()
    assert got.groupBy("person_id", "game_id").count().where("count > 1").count() == 0


def test_stream_state_holds_each_first_row_once(spark, sf001, tmp_path, monkeypatch):
    progress, wait = [], StreamingQuery.awaitTermination
    monkeypatch.setattr(StreamingQuery, "awaitTermination", lambda query: (wait(query), progress.extend(query.recentProgress)))
    name = "x" * 2000
    rows = FeedTables(spark, sf001).player_games.limit(300).withColumn("sourceFile", F.lit(name))
    rows.coalesce(1).write.parquet(str(tmp_path / "landing"))
    kept = stream_dedup_players(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")).count()
    written = sum(op.customMetrics["rocksdbTotalBytesWritten"] for p in progress for op in p.stateOperators)
    assert kept * len(name) < written < 1.5 * kept * len(name)


def test_classify_files(spark):
    listing = spark.createDataFrame(
        [("a", 1, "2024-01-01 00:00:00"), ("b", 2, "2024-01-01 00:00:00"), ("c", 3, "2024-01-01 00:00:00"),
         ("d", 4, "2024-01-02 00:00:00")], "path string, sizeBytes long, modifiedAt string"
    ).withColumn("modifiedAt", F.col("modifiedAt").cast("timestamp_ntz"))
    manifest = spark.createDataFrame(
        [("a", 1, "2024-01-01 00:00:00", "2024-01-03 00:00:00"), ("b", 9, "2024-01-01 00:00:00", "2024-01-03 00:00:00"),
         ("d", 9, "2024-01-02 00:00:00", "2024-01-02 00:00:00"), ("d", 4, "2024-01-02 00:00:00", "2024-01-04 00:00:00"),
         ("A", 1, "2024-01-01 00:00:00", "2024-01-03 00:00:00")],
        "path string, sizeBytes long, modifiedAt string, builtAt string",
    ).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("modifiedAt", "builtAt")})
    got = {r["path"]: (r["status"], r["stale"]) for r in classify_files(listing, manifest).collect()}
    assert got == {"a": ("unchanged", False), "b": ("changed", True), "c": ("new", True),
                   "d": ("unchanged", False), "A": ("removed", True)}


def test_csv_round_trip(spark, sf001, tmp_path):
    from courtline.plans.season import export_team_season_csv, season_features

    back = export_team_season_csv(spark, sf001, str(tmp_path))
    orig = season_features(spark, sf001)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in orig.schema]
    a, b = _rows(back), _rows(orig)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3]
        assert all(u == pytest.approx(v, rel=1e-12) if isinstance(u, float) else u == v for u, v in zip(x, y))


def test_stream_features_restart_matches_batch(spark, sf001, tmp_path):
    from courtline.operators.features import team_season_features
    from courtline.streaming.ingest import stream_season_features

    t = FeedTables(spark, sf001)
    lookup = TeamLookup.from_table(t.team_lookup)
    landing = str(tmp_path / "landing")
    files = _land(spark, t.team_games, landing, 3)
    os.replace(files[0][1], files[0][0])
    out, ck = str(tmp_path / "features"), str(tmp_path / "ck")
    partial = stream_season_features(spark, landing, lookup, out, ck).count()
    for target, part in files[1:]:
        os.replace(part, target)
        time.sleep(0.05)
    final = stream_season_features(spark, landing, lookup, out, ck)
    batch = team_season_features(clean_team_rows(t.team_games, lookup), games_unique=True)
    assert 0 < partial <= final.count()
    a, b = _rows(final), _rows(batch)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3]
        assert all(u == pytest.approx(v, rel=1e-12) if isinstance(u, float) else u == v for u, v in zip(x, y))


def test_list_files_reads_metadata_only(spark, tmp_path):
    from courtline.sources.manifest import list_files

    (tmp_path / "feeds" / "a").mkdir(parents=True)
    (tmp_path / "feeds" / "a" / "x.csv").write_text("h\n1\n")
    (tmp_path / "feeds" / "y.csv").write_text("h\n1\n2\n")
    got = {r["path"].rsplit("/", 1)[-1]: r["sizeBytes"] for r in list_files(spark, str(tmp_path / "feeds"), "*.csv").collect()}
    assert got == {"x.csv": 4, "y.csv": 6}
    plan = list_files(spark, str(tmp_path / "feeds"))._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_ensure_current_reuses_an_up_to_date_build(spark, sf001, tmp_path):
    from courtline.plans.refresh import build_refreshable, ensure_current
    from courtline.sources.manifest import manifest_of

    t = FeedTables(spark, sf001)
    lookup = TeamLookup.from_table(t.team_lookup)
    listing = t.source_files.where(F.col("feed") == "team-box")
    prev = str(tmp_path / "prev")
    built = build_refreshable(spark, t.team_games, lookup, listing, prev)
    manifest = spark.read.parquet(f"{prev}/manifest")
    same = ensure_current(spark, prev, t.team_games, lookup, listing, manifest, str(tmp_path / "new"))
    assert not (tmp_path / "new").exists()
    assert same.count() == built.count()
    forced = ensure_current(spark, prev, t.team_games, lookup, listing, manifest_of(listing),
                            str(tmp_path / "forced"), force=True)
    assert _rows(forced.select(*built.columns)) == _rows(built)


def test_refresh_ignores_damage_and_follows_the_lookup(spark, sf001, tmp_path):
    from courtline.operators.teams import TeamLookup
    from courtline.plans.cleaning import clean_team_rows
    from courtline.plans.refresh import build_refreshable, ensure_current, refresh_clean
    from courtline.sources.manifest import manifest_of

    t = FeedTables(spark, sf001)
    listing = t.source_files.where("feed = 'team-box'")
    manifest = manifest_of(listing)
    old = TeamLookup.from_table(t.team_lookup)
    built = build_refreshable(spark, t.team_games, old, listing, str(tmp_path / "one"))
    assert ensure_current(spark, str(tmp_path / "one"), t.team_games, old, listing, manifest, "unused").columns == built.columns
    built.limit(3).write.mode("overwrite").parquet(str(tmp_path / "one" / "damaged"))
    spark.read.parquet(str(tmp_path / "one" / "damaged")).write.mode("overwrite").parquet(str(tmp_path / "one" / "clean"))
    renamed = TeamLookup.from_table(t.team_lookup.withColumn("abbr", F.concat("abbr", F.lit("X"))))
    got = refresh_clean(spark, str(tmp_path / "one"), t.team_games, renamed, listing, manifest, str(tmp_path / "two"))
    want = clean_team_rows(t.team_games, renamed).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_failed_build_leaves_the_last_table(spark, sf001, tmp_path):
    import pytest

    from courtline.plans.cleaning import EmptyCleanTable, clean_team_games_job

    out, empty = str(tmp_path / "out"), str(tmp_path / "empty")
    rows = clean_team_games_job(spark, sf001, out).count()
    for name in ("team_games", "team_lookup", "source_files"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    with pytest.raises(EmptyCleanTable):
        clean_team_games_job(spark, empty, out)
    assert published_table(spark, out, "clean_team_games").count() == rows > 0
    assert published_table(spark, out, "manifest").count() > 0


def test_stream_features_count_a_repeated_batch_once(spark, sf001, tmp_path):
    from courtline.streaming.ingest import stream_season_features

    t = FeedTables(spark, sf001)
    lookup = TeamLookup.from_table(t.team_lookup)
    landing = str(tmp_path / "landing")
    for target, part in _land(spark, t.team_games, landing, 2):
        os.replace(part, target)
        time.sleep(0.05)
    out, ck = str(tmp_path / "features"), str(tmp_path / "ck")
    whole = _rows(stream_season_features(spark, landing, lookup, out, ck))
    # Without its commit the last batch counts as interrupted and runs again.
    for name in ("1", ".1.crc"):
        os.remove(f"{ck}/commits/{name}")
    assert _rows(stream_season_features(spark, landing, lookup, out, ck)) == whole
    totals = spark.read.parquet(f"{ck}/season-totals/batch_id=1")
    batch = clean_team_rows(t.team_games, lookup).where("season IS NOT NULL AND game_id IS NOT NULL")
    assert totals.agg(F.sum("Games")).first()[0] == batch.count()
