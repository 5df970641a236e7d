"""Keep the first delivered row per key.

"First" needs a total order, so callers pass ``order_by``; rows equal in it
must be copies. Spark keeps only the first row of each key in every task
before the shuffle, so a hot key - such as the single group of all null ids,
which may hold a large share of the rows - never lands whole in one task,
and columns that nobody reads later are not scanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FIRST = "__first"


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (nulls form their own group): the least by ``order_by``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(_FIRST, rank).where(F.col(_FIRST) == 1).drop(_FIRST)


def keep_first_counted(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count_col: str) -> DataFrame:
    """As ``keep_first``, with the group's size, copies included, in ``count_col``.

    An aggregate rather than a window, as the count needs every row: both are
    reduced in each task before the shuffle.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    out = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), F.struct(*order_by)).alias(_FIRST), F.count(F.lit(1)).alias(count_col))
    return out.select(*(F.col(c) if c in keys else F.col(f"{_FIRST}.{c}").alias(c) for c in df.columns), count_col)
