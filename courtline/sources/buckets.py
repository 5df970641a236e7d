"""Versioned tables in buckets: a build writes the buckets that changed and refers to earlier builds for the others.

A build is a folder that lists, for every table, where each of its buckets lies.
It comes into use by one row appended to the log of builds, after everything it
names has been written, so all its tables change at once and a build that stops
earlier leaves the last one in use. Folders of earlier builds are never changed.
One job at a time may add builds to a folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BUCKET = "bucket__"
LOG = "number long, folder string"
PLACES = "table string, bucket int, folder string"


def bucket_of(key: Column, buckets: int) -> Column:
    """Bucket of a key; nulls share one."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@dataclass
class Build:
    """One version of a set of tables under ``root``."""

    spark: SparkSession
    root: str
    number: int
    folder: str
    places: dict[str, dict[int, str]] = field(default_factory=dict)

    def read(self, table: str, schema: StructType, buckets: set[int] | None = None) -> DataFrame:
        """A table with the given schema, or only some of its buckets."""
        folders = [f for b, f in sorted(self.places.get(table, {}).items()) if buckets is None or b in buckets]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def write(self, table: str, rows: DataFrame, key: str, buckets: int, replaced: set[int]) -> None:
        """Replace the buckets ``replaced`` of a table by ``rows``, which belong to them; one that gets no row is gone."""
        folder = f"{self.folder}/{table}"
        dealt = rows.withColumn(BUCKET, bucket_of(F.col(key), buckets)).hint("rebalance", BUCKET)
        dealt.sortWithinPartitions(BUCKET, key).write.partitionBy(BUCKET).parquet(folder)
        written = self.spark.read.schema(StructType([*rows.schema.fields, StructField(BUCKET, IntegerType())])).parquet(folder)
        own = {r[0]: f"{folder}/{BUCKET}={r[0]}" for r in written.select(BUCKET).distinct().collect()}
        self.places[table] = {b: f for b, f in self.places.get(table, {}).items() if b not in replaced} | own

    def write_whole(self, table: str, rows: DataFrame) -> None:
        """Replace a small table as a whole."""
        rows.write.parquet(f"{self.folder}/{table}")
        self.places[table] = {0: f"{self.folder}/{table}"}

    def publish(self) -> None:
        """Bring the build into use."""
        places = [(table, bucket, folder) for table, own in self.places.items() for bucket, folder in own.items()]
        self.spark.createDataFrame(places, PLACES).coalesce(1).write.parquet(f"{self.folder}/places")
        self.spark.createDataFrame([(self.number, self.folder)], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/builds")


def last_build(spark: SparkSession, root: str) -> Build | None:
    """The build in use, if there is one."""
    spark.createDataFrame([], LOG).write.mode("append").parquet(f"{root}/builds")  # makes the folder if it is new
    last = spark.read.schema(LOG).parquet(f"{root}/builds").agg(F.max(F.struct("number", "folder"))).first()[0]
    if last is None:
        return None
    places: dict[str, dict[int, str]] = {}
    for table, bucket, folder in spark.read.schema(PLACES).parquet(f"{last.folder}/places").collect():
        places.setdefault(table, {})[bucket] = folder
    return Build(spark, root, last.number, last.folder, places)


def published_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the build in use."""
    return spark.read.parquet(*last_build(spark, root).places[table].values())


def next_build(spark: SparkSession, root: str, last: Build | None) -> Build:
    """A build that starts with the tables of the last one."""
    places = {table: dict(own) for table, own in last.places.items()} if last else {}
    return Build(spark, root, last.number + 1 if last else 1, f"{root}/build-{uuid.uuid4().hex[:12]}", places)
