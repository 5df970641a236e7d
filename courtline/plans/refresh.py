"""Incremental refresh of the clean team table.

A refreshable build keeps three tables: ``staged`` (every typed feed row),
``first`` (the staged row kept for each game) and ``clean``. A refresh
classifies feed files against the last manifest, reads only rows of new and
changed files, drops staged rows of removed and changed files, and chooses the
first row again only for the game ids those rows touch. Because that choice is
made over all staged rows of an affected game, a new early file can replace a
row kept before. Exclusion, codes and rates are derived anew for every row, so
a changed lookup or a damaged clean table leaves no trace. The manifest is
written last, so a failed refresh leaves the previous build current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.dedup import keep_first
from courtline.operators.teams import TeamLookup
from courtline.plans.cleaning import CLEAN_ORDER, TEAM_KEYS, finish_team_rows, require_rows, stage_team_rows
from courtline.session import new_run_dir
from courtline.sources.feeds import FeedTables
from courtline.sources.manifest import classify_files, manifest_of
from courtline.sources.sinks import read_parquet, write_parquet


def files_to_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``refresh_if_stale``: status of every listed or previously built feed file."""
    t = FeedTables(spark, tables_dir)
    return classify_files(t.source_files, t.build_manifest)


def _rows_of(feed: DataFrame, paths: DataFrame, path_col: str) -> DataFrame:
    """Rows of ``feed`` whose file is in ``paths``; the scan skips row groups outside the paths' range."""
    ends = paths.agg(F.min("path"), F.max("path")).first()
    near = feed.where(F.col(path_col).between(F.lit(ends[0]), F.lit(ends[1])))
    return near.join(paths.withColumnRenamed("path", path_col), path_col, "left_semi")


def _publish(spark: SparkSession, first: DataFrame, lookup: TeamLookup, listing: DataFrame, out: str) -> DataFrame:
    """Write the kept rows, the clean table made from them and, last, the manifest."""
    write_parquet(first, f"{out}/first")
    clean = finish_team_rows(spark.read.parquet(f"{out}/first"), lookup)
    write_parquet(clean, f"{out}/clean", partition_by=["season"], cluster_by=["game_id"])
    written = require_rows(read_parquet(spark, f"{out}/clean", like=clean), "team feed")
    write_parquet(manifest_of(listing), f"{out}/manifest")
    return written


def build_refreshable(spark: SparkSession, feed: DataFrame, lookup: TeamLookup, listing: DataFrame,
                      out: str) -> DataFrame:
    """Full build that keeps the staged rows a later refresh needs."""
    staged = stage_team_rows(feed)
    write_parquet(staged, f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    return _publish(spark, keep_first(staged, TEAM_KEYS, CLEAN_ORDER), lookup, listing, out)


def refresh_clean(
    spark: SparkSession,
    previous_dir: str,
    feed: DataFrame,
    lookup: TeamLookup,
    listing: DataFrame,
    manifest: DataFrame,
    out: str,
) -> DataFrame:
    """Refresh the build in ``previous_dir`` into ``out`` and return the new clean table."""
    status = classify_files(listing, manifest).where("stale").select("path", "status")
    stale = status.select("path")
    reread = status.where(F.col("status").isin("new", "changed")).select("path")

    # Staged columns in the order the cleaning produces them, whatever order was stored.
    cols = stage_team_rows(feed).columns
    prev_staged = spark.read.parquet(f"{previous_dir}/staged").select(*cols)
    prev_first = spark.read.parquet(f"{previous_dir}/first").select(*cols)
    stale_files = stale.withColumnRenamed("path", "source_file")
    dropped = prev_staged.join(stale_files, "source_file", "left_semi").select(*cols)
    kept = prev_staged.join(stale_files, "source_file", "left_anti").select(*cols)
    fresh = stage_team_rows(_rows_of(feed, reread, "sourceFile")).select(*cols)

    # Game ids whose keep-first may change; a null id is a group of its own.
    touched = dropped.select("game_id").unionByName(fresh.select("game_id")).distinct()
    write_parquet(touched, f"{out}/touched")
    touched = spark.read.parquet(f"{out}/touched")

    staged = kept.unionByName(fresh)
    write_parquet(staged, f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")

    def hit(df: DataFrame) -> F.Column:
        return df["game_id"].eqNullSafe(touched["game_id"])

    redo = staged.join(touched, hit(staged), "left_semi")
    carried = prev_first.join(touched, hit(prev_first), "left_anti").select(*cols)
    first = carried.unionByName(keep_first(redo, TEAM_KEYS, CLEAN_ORDER).select(*cols))
    return _publish(spark, first, lookup, listing, out)


def ensure_current(
    spark: SparkSession,
    previous_dir: str,
    feed: DataFrame,
    lookup: TeamLookup,
    listing: DataFrame,
    manifest: DataFrame,
    out: str,
    force: bool = False,
) -> DataFrame:
    """The clean table, refreshed only when some feed file is stale (or when forced).

    When every listed file matches the manifest the stored table is returned
    as it is; otherwise the refresh runs into ``out``.
    """
    stale = classify_files(listing, manifest).where("stale")
    if not force and stale.isEmpty():
        like = finish_team_rows(spark.read.parquet(f"{previous_dir}/first"), lookup)
        return read_parquet(spark, f"{previous_dir}/clean", like=like)
    return refresh_clean(spark, previous_dir, feed, lookup, listing, manifest, out)


def incremental_clean_refresh(spark: SparkSession, tables_dir: str, previous_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Refresh a previous refreshable build against the feed folder's listing and manifest."""
    t = FeedTables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "incremental_clean_refresh")
    return refresh_clean(spark, previous_dir, t.team_games, TeamLookup.from_table(t.team_lookup),
                         t.source_files.where(F.col("feed") == "team-box"), t.build_manifest, out)
