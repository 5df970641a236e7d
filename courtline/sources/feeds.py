"""Explicit schemas and readers for the raw feed tables.

Feeds are read with a fixed schema instead of inference: inference costs a
pass over the data and may change types from one delivery to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TEAM_GAMES_SCHEMA = _schema(
    ("gameId", _L), ("gameDate", _S), ("teamCity", _S), ("teamName", _S), ("teamId", _L),
    ("opponentTeamCity", _S), ("opponentTeamName", _S), ("opponentTeamId", _L),
    ("home", _L), ("win", _L), ("gameLabel", _S), ("gameSubLabel", _S),
    ("teamScore", _D), ("opponentScore", _D),
    ("fieldGoalsMade", _D), ("fieldGoalsAttempted", _D),
    ("threePointersMade", _D), ("threePointersAttempted", _D),
    ("freeThrowsMade", _D), ("freeThrowsAttempted", _D),
    ("reb", _D), ("oreb", _D), ("dreb", _D), ("ast", _D), ("tov", _D), ("stl", _D), ("blk", _D),
    ("plusMinus", _D), ("numMinutes", _S),
    ("loadedAt", _TS), ("sourceFile", _S), ("sourceRow", _L),
)

PLAYER_GAMES_SCHEMA = _schema(
    ("personId", _L), ("gameId", _L), ("gameDate", _S), ("playerName", _S),
    ("teamCity", _S), ("teamName", _S), ("opponentTeamCity", _S), ("opponentTeamName", _S),
    ("home", _L), ("min", _S),
    ("pts", _D), ("reb", _D), ("ast", _D), ("stl", _D), ("blk", _D), ("tov", _D),
    ("fgm", _D), ("fga", _D), ("fg3m", _D), ("fg3a", _D), ("ftm", _D), ("fta", _D),
    ("plusMinus", _D),
    ("loadedAt", _TS), ("sourceFile", _S), ("sourceRow", _L),
)

TEAM_LOOKUP_SCHEMA = _schema(
    ("entryId", _L), ("tier", _S), ("lookupKey", _S), ("abbr", _S), ("priority", _I),
)

SOURCE_FILES_SCHEMA = _schema(
    ("path", _S), ("feed", _S), ("sizeBytes", _L), ("modifiedAt", _TS),
)

BUILD_MANIFEST_SCHEMA = _schema(
    ("path", _S), ("sizeBytes", _L), ("modifiedAt", _TS), ("builtAt", _TS),
)

SCHEMAS = {
    "team_games": TEAM_GAMES_SCHEMA,
    "player_games": PLAYER_GAMES_SCHEMA,
    "team_lookup": TEAM_LOOKUP_SCHEMA,
    "source_files": SOURCE_FILES_SCHEMA,
    "build_manifest": BUILD_MANIFEST_SCHEMA,
}

# Order in which the feeds delivered their rows; rows equal in all three are copies.
DELIVERY_ORDER = ("loadedAt", "sourceFile", "sourceRow")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed table as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_feed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a folder of headered CSV feed files with the feed's declared schema.

    Quotes are escaped by doubling; fields that do not parse as their type
    become null rather than failing the job.
    """
    return (spark.read.schema(SCHEMAS[name]).option("header", True).option("escape", '"')
            .option("nullValue", "\\N").option("mode", "PERMISSIVE").csv(path))


class FeedTables:
    """The feed tables of one folder, read lazily with explicit schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
