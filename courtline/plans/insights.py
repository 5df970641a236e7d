"""Insights over clustered team-seasons: trends, leaders, profiles, outliers and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import stats as ST
from courtline.operators.trends import metric_trends, trend_leaders
from courtline.plans.season import season_features
from courtline.plans.styles import StyleModel, team_styles
from courtline.session import materialize, new_run_dir
from courtline.sources.sinks import write_csv


# ------------------------------------------------------------ feature-only insights

def team_metric_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_trends(season_features(spark, tables_dir))


def trend_leaders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_leaders(metric_trends(season_features(spark, tables_dir)))


def trend_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    trends = metric_trends(season_features(spark, tables_dir))
    return trends.agg(
        F.count(F.lit(1)).alias("trend_rows"),
        F.count_if(F.col("slope").isNull()).alias("null_slopes"),
    )


def metric_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.metric_ranges(season_features(spark, tables_dir))


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.completeness(season_features(spark, tables_dir))


def approx_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.metric_quantiles(season_features(spark, tables_dir))


# ------------------------------------------------------------ insights that need clusters

def zscore_outliers_of(model: StyleModel) -> DataFrame:
    return ST.zscore_outliers(model.attached())


def zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zscore_outliers_of(team_styles(spark, tables_dir)).select(
        "season", "team", "metric", "value", "z_score", "cluster", "style_name")


def outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.zscore_outliers(season_features(spark, tables_dir)).groupBy("metric").agg(
        F.count(F.lit(1)).alias("outliers"))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.cluster_profile(team_styles(spark, tables_dir).attached())


def cluster_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.cluster_ranking(ST.cluster_profile(team_styles(spark, tables_dir).attached()))


def cluster_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    attached = team_styles(spark, tables_dir).attached()
    return attached.groupBy("cluster", "style_name").agg(F.count(F.lit(1)).alias("rows"))


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the insight input before and after styles are attached."""
    m = team_styles(spark, tables_dir)
    before = m.features.agg(F.count(F.lit(1)).alias("rows_before"))
    after = m.attached().agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.count_distinct("team").alias("teams"),
        F.count_distinct("season").alias("seasons"),
        F.count_distinct("cluster").alias("clusters"),
    )
    rows_before = before.first()[0]
    return after.select(F.lit(rows_before).cast("bigint").alias("rows_before"), "*")


def insights_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole insights job: attach styles once, then write trends, leaders, cluster
    profiles and outliers as CSV folders. Returns ``table_name, rows, path``."""
    out = out_dir or new_run_dir(spark, "insights_report")
    m = team_styles(spark, tables_dir)
    attached = materialize(m.attached())
    trends = materialize(metric_trends(attached))
    tables = {
        "insights_trends": trends,
        "insights_leaders": trend_leaders(trends),
        "insights_clusters": ST.cluster_profile(attached),
        "insights_outliers": ST.zscore_outliers(attached),
    }
    written = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        write_csv(df, path)
        written.append(spark.read.option("header", True).csv(path).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.lit(path).alias("path")))
    result = written[0]
    for w in written[1:]:
        result = result.unionByName(w)
    return result
