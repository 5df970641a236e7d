"""Streaming ingest of the feeds with exactly-once keep-first.

Feed rows arrive in delivery order, in batches of any size. Keep-first keeps
state per key in the checkpointed state store, so the first arrival of a key
is emitted once and later arrivals, copies and corrections are dropped
however late they come.

``first_arrivals`` is a streaming ``min`` aggregate in update mode. State per
key is the earliest row and the first and last batch times that saw the key; a
key is new in a batch when both times are that batch's. The state is kept in
RocksDB, on disk and with bounded memory, as it holds one row for every key.
A batch saves only what it changed, and rows are not counted, for which each
write would first look its key up.

Sinks are ``foreachBatch`` writes keyed by batch id (a replayed batch
overwrites its own output), so a job stopped at any point and restarted from
its checkpoint neither loses nor repeats rows. No watermark is set: rows
arriving months late still count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.names import normalize_columns
from courtline.operators.features import features_from_totals, season_total_aggs
from courtline.operators.teams import TeamLookup
from courtline.plans.cleaning import CLEAN_ORDER, finish_team_rows, stage_team_rows
from courtline.sources.feeds import PLAYER_GAMES_SCHEMA, TEAM_GAMES_SCHEMA
from courtline.sources.sinks import write_parquet

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed_stream(spark: SparkSession, landing_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet feed files arriving in ``landing_dir``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def first_arrivals(stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Streaming keep-first as a JVM aggregate; run it in update output mode.

    Emits, per key touched by a batch, ``__first`` (the earliest row by
    ``order_by``, whose columns come first in it so that the state holds them
    once) and the first and last batch times of the key. Pass each batch to
    ``new_first_rows``.
    """
    keys = list(keys)
    payload = [c for c in stream.columns if c not in (*keys, *order_by)]
    return stream.withColumn("__at", F.current_timestamp()).groupBy(*keys).agg(
        F.min(F.struct(*order_by, *payload)).alias("__first"),
        F.min("__at").alias("__since"),
        F.max("__at").alias("__last"),
    )


def new_first_rows(batch: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Rows of the keys first seen in this batch (update mode re-emits older keys too)."""
    cols = [F.col(c) if c in keys else F.col(f"__first.{c}").alias(c) for c in columns]
    return batch.where(F.col("__since") == F.col("__last")).select(*cols)


def _write_batch(df: DataFrame, out_dir: str, batch_id: int, partition_by: Sequence[str] = (),
                 cluster_by: Sequence[str] = ()) -> None:
    write_parquet(df, f"{out_dir}/batch_id={batch_id}", partition_by, cluster_by)


def _run(writer, spark: SparkSession) -> None:
    """Run the stream over all that has landed, with its state in RocksDB; the session keeps its own settings."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        q = writer.trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def clean_team_stream(spark: SparkSession, landing_dir: str, lookup: TeamLookup, write: Callable[[DataFrame, int], None],
                      checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Give ``write`` each batch's new games with the batch id, until the landing folder is drained.

    Keep-first runs in the stream (state in the checkpoint); the new games are
    then excluded, labelled, resolved and derived exactly as the batch job does.
    Returns an empty table with the clean columns.
    """
    staged = stage_team_rows(read_feed_stream(spark, landing_dir, TEAM_GAMES_SCHEMA, files_per_batch))
    columns = staged.columns

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write(finish_team_rows(new_first_rows(batch, columns, ["game_id"]), lookup), batch_id)

    _run(first_arrivals(staged, ["game_id"], CLEAN_ORDER).writeStream.outputMode("update")
         .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir), spark)
    return finish_team_rows(spark.createDataFrame([], staged.schema), lookup)


def stream_clean_team_games(spark: SparkSession, landing_dir: str, lookup: TeamLookup,
                            out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Append clean team rows to ``out_dir`` until the landing folder is drained; returns the table.

    Each batch's new games are written under the batch id, partitioned by season.
    """
    def write(clean: DataFrame, batch_id: int) -> None:
        _write_batch(clean, out_dir, batch_id, ["season"], ["game_id"])

    like = clean_team_stream(spark, landing_dir, lookup, write, checkpoint_dir, files_per_batch)
    schema = T.StructType([*like.schema.fields, T.StructField("batch_id", T.IntegerType())])
    return spark.read.schema(schema).parquet(out_dir).select(*like.columns)


def stream_dedup_players(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """First arrival per (person, game) of the player feed stream."""
    s = normalize_columns(read_feed_stream(spark, landing_dir, PLAYER_GAMES_SCHEMA, files_per_batch))
    s = s.select("person_id", "game_id", "source_file", "source_row", "pts", "loaded_at")
    keys = ["person_id", "game_id"]
    columns = ["person_id", "game_id", "source_file", "source_row", "pts"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(new_first_rows(batch, columns, keys), out_dir, batch_id)

    _run(first_arrivals(s, keys, CLEAN_ORDER).writeStream.outputMode("update")
         .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir), spark)
    schema = "person_id bigint, game_id bigint, source_file string, source_row bigint, pts double, batch_id int"
    return spark.read.schema(schema).parquet(out_dir).select(*columns)


def stream_season_features(spark: SparkSession, landing_dir: str, lookup: TeamLookup,
                           out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Keep team-season features current as team rows arrive.

    The totals of every (season, team) are kept in the checkpoint folder, one
    small table for each batch: those after the batch before plus the new
    games. A batch that is run again starts from the same totals. The season
    rows that its games changed are written under the batch id; the features
    table is the latest version of each row.
    """
    totals_dir, updates_dir, keys = f"{checkpoint_dir}/season-totals", f"{out_dir}/updates", ["season", "team"]

    def write(clean: DataFrame, batch_id: int) -> None:
        new = (clean.where(F.col("season").isNotNull()).groupBy("season", F.col("player_team_abbr").alias("team"))
               .agg(*season_total_aggs(clean.columns, games_unique=True)).withColumn("changed", F.lit(True)))
        session = clean.sparkSession
        if batch_id:
            known = session.read.schema(new.schema).parquet(f"{totals_dir}/batch_id={batch_id - 1}")
            new = new.unionByName(known.withColumn("changed", F.lit(False)))
        sums = [F.sum(c).alias(c) for c in new.columns if c not in (*keys, "changed")]
        totals = new.groupBy(*keys).agg(*sums, F.max("changed").alias("changed"))
        path = f"{totals_dir}/batch_id={batch_id}"
        totals.write.mode("overwrite").parquet(path)
        changed = session.read.schema(totals.schema).parquet(path).where("changed")
        features_from_totals(changed).write.mode("overwrite").parquet(f"{updates_dir}/batch_id={batch_id}")

    clean_team_stream(spark, landing_dir, lookup, write, checkpoint_dir, files_per_batch)
    return season_features_table(spark, out_dir)


def season_features_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current features: the most recent version of each (season, team) row."""
    u = spark.read.parquet(f"{out_dir}/updates")
    cols = [c for c in u.columns if c != "batch_id"]
    latest = u.groupBy("season", "team").agg(F.max_by(F.struct(*cols), "batch_id").alias("__r"))
    return latest.select(*[F.col(f"__r.{c}").alias(c) for c in cols])
