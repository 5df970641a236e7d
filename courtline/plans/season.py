"""Team-season features: the flagship roll-up and its publishing job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators.features import check_required, team_season_features
from courtline.plans.cleaning import FEATURE_RAW_COLUMNS, clean_team_table
from courtline.session import new_run_dir
from courtline.sources.sinks import ensure_database, publish_table, read_csv, write_csv


def season_features(spark: SparkSession, tables_dir: str, by_side: bool = False) -> DataFrame:
    """Plan of team-season features from the raw team feed (only needed columns are read).

    ``by_side`` keeps both sides of every game (keep-first per game and team).
    """
    clean = clean_team_table(spark, tables_dir, by_side=by_side, columns=FEATURE_RAW_COLUMNS)
    check_required(clean)
    return team_season_features(clean, games_unique=True)


def team_season_features_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the features, publish them as a catalog table and as a headered CSV folder.

    Returns the published table. The CSV is written from the published table,
    so the cleaning plan runs once.
    """
    out = out_dir or new_run_dir(spark, "team_season_features")
    features = season_features(spark, tables_dir)
    ensure_database(spark, f"{out}/catalog")
    table = publish_table(features, "team_season_features", f"{out}/catalog/team_season_features")
    published = spark.table(table).select(*features.columns)
    write_csv(published, f"{out}/csv/team_season_features")
    return published


def team_season_features_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features counting both sides of every game."""
    return season_features(spark, tables_dir, by_side=True)


def export_team_season_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the features as a headered CSV folder (overwriting it) and read them back."""
    out = out_dir or new_run_dir(spark, "export_team_season_csv")
    features = season_features(spark, tables_dir)
    path = f"{out}/team_season_features"
    write_csv(features, path)
    return read_csv(spark, path, features)
