"""Distribution statistics over team-season metrics: profiles, outliers, ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.operators.features import KEY_METRICS, present_key_metrics
from courtline.operators.reshape import metrics_long

Z_THRESHOLD = 2.5


def metric_summary(long: DataFrame) -> DataFrame:
    """Per metric: n, mean, sample std, min and max of non-null values (one small row each)."""
    return long.groupBy("metric").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def zscore_outliers(
    rows: DataFrame,
    metrics: Sequence[str] = KEY_METRICS,
    threshold: float = Z_THRESHOLD,
    carry: Sequence[str] = ("cluster", "style_name"),
) -> DataFrame:
    """Rows whose metric lies more than ``threshold`` sample std from the metric's mean.

    Only metrics with at least 3 non-null values count; a constant metric
    yields nothing. The per-metric summary has one row per metric, so it is
    broadcast to the rows.
    """
    carry = [c for c in carry if c in rows.columns]
    long = metrics_long(rows, ["season", "team", *carry], metrics)
    stats = metric_summary(long).where(
        (F.col("n") >= 3) & (F.col("max_value") > F.col("min_value")) & (F.col("std") > 0)
    )
    z = F.abs(F.col("value") - F.col("mean")) / F.col("std")
    return (
        long.join(F.broadcast(stats.select("metric", "mean", "std")), "metric")
        .withColumn("z_score", z)
        .where(F.col("z_score") > threshold)
        .select("season", "team", "metric", "value", "z_score", *carry)
    )


def cluster_profile(attached: DataFrame, metrics: Sequence[str] = KEY_METRICS) -> DataFrame:
    """Per non-null cluster: style, row count and mean, exact median and sample std per metric.

    The median is exact, so each cluster's values of one metric meet in one
    aggregation buffer; team-seasons are bounded by teams times seasons, not
    by the feed size.
    """
    metrics = present_key_metrics(attached, metrics)
    style = (
        F.min("style_name") if "style_name" in attached.columns
        else F.concat(F.lit("Cluster "), F.col("cluster").cast("string"))
    )
    aggs = [style.alias("style_name"), F.count(F.lit(1)).alias("team_count")]
    for m in metrics:
        aggs += [
            F.avg(m).alias(f"{m}_mean"),
            F.median(m).alias(f"{m}_median"),
            F.stddev_samp(m).alias(f"{m}_std"),
        ]
    return attached.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(*aggs)


def cluster_ranking(profile: DataFrame) -> DataFrame:
    """Clusters ranked by mean true shooting, highest first; ties by cluster id."""
    w = Window.orderBy(F.desc("TS_pct_mean"), F.asc("cluster"))
    return profile.select(
        F.row_number().over(w).alias("rank"), "cluster", "style_name", "TS_pct_mean"
    )


def metric_ranges(features: DataFrame, metrics: Sequence[str] = KEY_METRICS) -> DataFrame:
    """Min and max per key metric; flags shooting rates outside [0, 1] and negative AST/TOV."""
    long = metrics_long(features, ["season", "team"], present_key_metrics(features, metrics),
                        drop_nulls=False)
    g = long.groupBy("metric").agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    rate = F.col("metric").isin("TS_pct", "eFG_pct")
    bad = (rate & ((F.col("min_value") < 0) | (F.col("max_value") > 1))) | (
        (F.col("metric") == "AST_to_TOV") & (F.col("min_value") < 0)
    )
    return g.withColumn("out_of_range", F.coalesce(bad, F.lit(False)))


def metric_quantiles(
    features: DataFrame, metrics: Sequence[str] = KEY_METRICS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile per metric (Greenwald-Khanna sketch), exact n.

    The sketch merges map-side, so memory stays bounded by ``accuracy`` however
    many rows there are; rank error is at most n / accuracy.
    """
    long = metrics_long(features, ["season", "team"], present_key_metrics(features, metrics))
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return long.groupBy("metric").agg(F.count("value").alias("n"), q.alias("__q")).select(
        "metric", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


def completeness(features: DataFrame, metrics: Sequence[str] = KEY_METRICS) -> DataFrame:
    """Rows, rows with every key metric present and their percentage."""
    present = F.lit(True)
    for m in metrics:
        present = present & (F.col(m).isNotNull() if m in features.columns else F.lit(False))
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(present).alias("complete_rows"),
    ).withColumn(
        "pct_complete",
        F.try_divide(F.lit(100.0) * F.col("complete_rows"), F.col("rows")),
    )
