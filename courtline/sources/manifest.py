"""Compare the current listing of feed files with the manifest of the last build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``path, sizeBytes, modifiedAt`` of the files under ``folder`` (recursively).

    Uses the ``binaryFile`` source with only its metadata columns selected,
    so file contents are never read; the listing itself is distributed for
    large folders.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select(
        "path",
        F.col("length").alias("sizeBytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modifiedAt"),
    )


def latest_manifest(manifest: DataFrame) -> DataFrame:
    """The entry with the latest ``builtAt`` per path (retried builds repeat paths)."""
    return manifest.groupBy("path").agg(
        F.max_by(F.struct("sizeBytes", "modifiedAt"), "builtAt").alias("__m")
    ).select("path", F.col("__m.sizeBytes").alias("m_size"), F.col("__m.modifiedAt").alias("m_mtime"))


def classify_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """``path, status, stale`` for every path listed now or recorded by the last build.

    new: listed, not in the manifest; removed: in the manifest, not listed;
    changed: in both with a different size or modification time; otherwise
    unchanged. Paths compare exactly.
    """
    now = listing.select("path", F.col("sizeBytes").alias("l_size"),
                         F.col("modifiedAt").alias("l_mtime"), F.lit(True).alias("__listed"))
    prev = latest_manifest(manifest).withColumn("__built", F.lit(True))
    j = now.join(prev, "path", "full_outer")
    status = (
        F.when(F.col("__built").isNull(), F.lit("new"))
        .when(F.col("__listed").isNull(), F.lit("removed"))
        .when(~F.col("l_size").eqNullSafe(F.col("m_size")) | ~F.col("l_mtime").eqNullSafe(F.col("m_mtime")),
              F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select("path", status.alias("status")).withColumn("stale", F.col("status") != "unchanged")


def manifest_of(listing: DataFrame) -> DataFrame:
    """A new manifest recording the listing as seen now."""
    return listing.select("path", "sizeBytes", "modifiedAt",
                          F.current_timestamp().cast("timestamp_ntz").alias("builtAt"))


def content_digest(table: DataFrame) -> str:
    """Text that changes with any row of a table, whatever the order of rows and columns."""
    row = F.xxhash64(*sorted(table.columns))
    return ":".join(map(str, table.agg(F.count("*"), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).first()))
