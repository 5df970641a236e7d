"""Writers for Parquet, CSV and catalog tables, and their readers.

Every writer targets a folder chosen by the caller; ``overwrite`` replaces
that folder's dataset, as a sink that republishes a table should.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CATALOG_DATABASE = "courtline"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  cluster_by: Sequence[str] = ()) -> None:
    """Write Parquet, optionally partitioned into folders.

    With ``cluster_by`` (and partition columns), rows are first rebalanced
    by the partition columns - a hash shuffle in which adaptive execution
    splits large folders and merges small ones, with no sampling pass - and
    sorted by ``cluster_by`` inside each task. Each task then writes files
    for one folder instead of one small file per folder, and sorted files
    let Parquet min/max statistics skip row groups on lookups.
    """
    if cluster_by:
        df = df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")
        df = df.sortWithinPartitions(*partition_by, *cluster_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_parquet(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a written table back, with ``like``'s schema and column order when given."""
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV folder; nulls become empty fields, empty text ``""``, quotes are doubled.

    Blanks around values are kept (Spark's writer trims them by default).
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


# Unquoted empty fields read as null and quoted ones (``""``) as empty text only
# when the null marker is not the empty string itself.
CSV_NULL_MARKER = "\\N"


def read_csv(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a headered CSV folder with the column names and types of ``like``."""
    return (spark.read.schema(like.schema).option("header", True).option("escape", '"')
            .option("nullValue", CSV_NULL_MARKER).option("mode", "FAILFAST").csv(path))


def ensure_database(spark: SparkSession, location: str, name: str = CATALOG_DATABASE) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def publish_table(
    df: DataFrame,
    name: str,
    path: str,
    database: str = CATALOG_DATABASE,
    bucket_by: str | None = None,
    buckets: int | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Replace catalog table ``database.name`` with ``df``, stored at ``path``.

    With ``bucket_by`` rows are hashed into ``buckets`` files sorted by that
    column, so later joins and lookups on it skip the shuffle and sort; by
    default there are as many as the session has shuffle partitions. The
    rows are first repartitioned by the same hash into ``buckets`` tasks, so
    each task writes one bucket file rather than one file per bucket.
    """
    full = f"{database}.{name}"
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if bucket_by and not partition_by:
        df = df.repartition(buckets, bucket_by)
    w = df.write.mode("overwrite").option("path", path).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if bucket_by:
        w = w.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    w.saveAsTable(full)
    return full
