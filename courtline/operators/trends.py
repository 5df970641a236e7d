"""Per-team metric trends across seasons and their leaders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.operators.features import KEY_METRICS
from courtline.operators.reshape import metrics_long

# The slope is fitted to this many most recent values.
SLOPE_WINDOW = 5
LEADERS_PER_CATEGORY = 5


def metric_trends(
    features: DataFrame,
    metrics: Sequence[str] = KEY_METRICS,
    slope_window: int = SLOPE_WINDOW,
) -> DataFrame:
    """Per (team, metric) with at least two non-null values, in season order.

    ``first_value``/``last_value`` are the first and last non-null values and
    ``yoy_delta`` their difference over the whole history (not year over
    year). ``slope`` is the least-squares slope of the last ``slope_window``
    values against their positions; gaps between seasons are ignored.
    """
    long = metrics_long(features, ["team", "season"], metrics)
    recent = F.row_number().over(Window.partitionBy("team", "metric").orderBy(F.desc("season")))
    long = long.withColumn("__r", recent)
    # Positions 0..m-1 of the last m values equal m - r; the slope is the same against -r.
    x = F.when(F.col("__r") <= slope_window, -F.col("__r").cast("double"))
    return (
        long.groupBy("team", "metric")
        .agg(
            F.min_by("value", "season").alias("first_value"),
            F.max_by("value", "season").alias("last_value"),
            F.count("value").alias("seasons_count"),
            F.regr_slope(F.when(x.isNotNull(), F.col("value")), x).alias("slope"),
        )
        .where(F.col("seasons_count") >= 2)
        .select(
            "team", "metric",
            (F.col("last_value") - F.col("first_value")).alias("yoy_delta"),
            "slope", "first_value", "last_value", "seasons_count",
        )
    )


def trend_leaders(trends: DataFrame, n: int = LEADERS_PER_CATEGORY) -> DataFrame:
    """Per metric, the ``n`` largest deltas ('Top Improvers') and ``n`` smallest ('Top Decliners').

    Ties go to the team that sorts first. The sign is not checked, so a team
    can be in both categories. Spark plans each top-n as a group limit that
    runs before the shuffle.
    """
    def top(order, category: str) -> DataFrame:
        w = Window.partitionBy("metric").orderBy(order, F.col("team").asc())
        return (
            trends.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") <= n)
            .drop("__rank")
            .withColumn("category", F.lit(category))
        )

    return top(F.col("yoy_delta").desc(), "Top Improvers").unionByName(
        top(F.col("yoy_delta").asc(), "Top Decliners")
    )
