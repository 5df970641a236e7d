"""Long (one row per metric) views of wide feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def metrics_long(
    df: DataFrame,
    ids: Sequence[str],
    metrics: Sequence[str],
    drop_nulls: bool = True,
    name: str = "metric",
) -> DataFrame:
    """``(ids..., metric, value)``, one row per id row and metric; nulls dropped by default."""
    metrics = [m for m in metrics if m in df.columns]
    long = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        list(ids), metrics, name, "value"
    )
    return long.where(F.col("value").isNotNull()) if drop_nulls else long
