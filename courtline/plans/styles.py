"""The clustering job: standardise team-season features, pick k by silhouette,
assign clusters, project on principal components and name each style."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.operators import clustering as C
from courtline.operators.features import feature_columns
from courtline.operators.styles import attach_styles, cluster_z_profile, style_labels
from courtline.plans.season import season_features
from courtline.session import materialize, new_run_dir, shared_root
from courtline.sources.buckets import Build, last_build, next_build
from courtline.sources.manifest import content_digest
from courtline.sources.sinks import ensure_database, publish_table, write_csv


SCORES = "k int, silhouette double, inertia double, selected boolean"
ASSIGNMENTS = "season string, team string, z array<double>, cluster int"
PROFILE = "cluster int, feature string, mean_z double"
CENTRES = "cluster int, mean array<double>"
SCALE = "place int, feature string, mean double, std double"
LOADINGS = "place int, loadings array<double>"

# Part of the fingerprint of stored models; raise it when learning changes, so that they are learnt anew.
MODEL_VERSION = 1


@dataclass
class StyleModel:
    """Features and what was learnt from them, read from a stored build; all tables are small (one row per team-season or less)."""

    features: DataFrame
    build: Build

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.build.read(table, StructType.fromDDL(schema))

    @cached_property
    def assignments(self) -> DataFrame:
        return self._read("assignments", ASSIGNMENTS)

    @cached_property
    def scores(self) -> DataFrame:
        """k, silhouette, inertia, selected; empty with too few team-seasons to cluster."""
        return self._read("scores", SCORES)

    @cached_property
    def profile(self) -> DataFrame:
        return self._read("profile", PROFILE)

    @cached_property
    def labels(self) -> DataFrame:
        return style_labels(self.profile)

    @cached_property
    def best_k(self) -> int | None:
        best = self.scores.where("selected").first()
        return best.k if best else None

    @cached_property
    def loadings(self) -> np.ndarray:
        return np.array([r.loadings for r in self._read("loadings", LOADINGS).orderBy("place").collect()])

    def attached(self) -> DataFrame:
        return attach_styles(self.features, self.assignments, self.labels)

    def place(self, features: DataFrame) -> DataFrame:
        """``season, team, cluster, distance`` of any team-seasons: the nearest centre on the scale learnt; nothing is learnt.

        A null value, and one of a feature that was constant, lies at the mean.
        """
        scale = self._read("scale", SCALE).orderBy("place").collect()
        z = F.array(*[F.coalesce((F.col(r.feature).cast("double") - r.mean) / r.std, F.lit(0.0)) if r.std else F.lit(0.0) for r in scale])
        centres = self._read("centres", CENTRES).collect()
        if not centres:
            return features.select("season", "team", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
        nearest = F.array_min(F.array(*[
            F.struct(F.sqrt(C.squared_distance(F.col("z"), F.array(*map(F.lit, r.mean)))).alias("distance"), F.lit(r.cluster).alias("cluster"))
            for r in centres]))
        return features.select("season", "team", z.alias("z")).select("season", "team", nearest.alias("n")).select(
            "season", "team", "n.cluster", "n.distance")


# Rows per partition of the standardised vectors: every k-means iteration is a
# job over them, so a small table in many partitions only adds task overhead.
ROWS_PER_VECTOR_PARTITION = 100_000


def style_vectors(features: DataFrame) -> DataFrame:
    """Standardised vectors, dealt and sorted by season and team so that seeded fits repeat whatever the input's order."""
    parts = max(1, math.ceil(features.count() / ROWS_PER_VECTOR_PARTITION))
    vectors = C.standardized_vectors(features, feature_columns(features))
    return materialize(vectors.repartition(parts, "season", "team").sortWithinPartitions("season", "team"))


def _learn(build: Build, feats: DataFrame, ks: list[int], seed: int, starts: int) -> None:
    """Fit k-means for each k and write the best, with its scores, profile, scale and principal components."""
    spark, columns = feats.sparkSession, feature_columns(feats)
    if not ks:
        for table, schema in (("assignments", ASSIGNMENTS), ("scores", SCORES), ("profile", PROFILE),
                              ("centres", CENTRES), ("scale", SCALE), ("loadings", LOADINGS)):
            build.write_whole(table, spark.createDataFrame([], schema))
        return
    vectors = style_vectors(feats)
    with ThreadPoolExecutor(max_workers=1) as side:
        pca = side.submit(C.pca_loadings, vectors)
        fits = C.fit_kmeans_grid(vectors, ks, seed=seed, starts=starts)
        loadings = pca.result()
    assigned = {k: C.assign(vectors, fits[k]) for k in ks}
    points = materialize(C.labeled_points([assigned[k] for k in ks]))
    sil = {int(r["labeling"]): r["silhouette"] for r in C.silhouettes(points, len(ks)).collect()}
    rows = [(k, sil.get(i), fits[k].cost) for i, k in enumerate(ks)]
    best = max(rows, key=lambda r: (r[1] if r[1] is not None else -np.inf, -r[0]))[0]
    build.write_whole("scores", spark.createDataFrame([(*row, row[0] == best) for row in rows], SCORES).coalesce(1))
    build.write_whole("assignments", assigned[best])
    assignments = build.read("assignments", StructType.fromDDL(ASSIGNMENTS))
    build.write_whole("centres", C.cluster_means(assignments))
    build.write_whole("profile", cluster_z_profile(feats.join(assignments.drop("z"), ["season", "team"])))
    stats = C.FeatureStats.fit(feats, columns)
    build.write_whole("scale", spark.createDataFrame(
        [(i, c, stats.mean[c], None if stats.constant[c] else stats.std[c]) for i, c in enumerate(columns)], SCALE).coalesce(1))
    build.write_whole("loadings", spark.createDataFrame([(i, row) for i, row in enumerate(loadings.tolist())], LOADINGS).coalesce(1))


def fit_styles(
    features: DataFrame,
    k_range: Sequence[int] = C.K_RANGE,
    seed: int = C.SEED,
    starts: int = C.STARTS,
    models_dir: str | None = None,
) -> StyleModel:
    """Fit k-means for each k in the inclusive range; the best silhouette wins, smaller k on ties.

    Models are stored in ``models_dir`` (by default in the shared folder) under a
    fingerprint of the features and settings, and learnt again only if those have
    changed. With too few rows for every k there are no clusters, and rows have none.
    """
    feats = materialize(features)
    spark, n = feats.sparkSession, feats.count()
    ks = [k for k in range(k_range[0], k_range[1] + 1) if 2 <= k <= n - 1]
    settings = f"{MODEL_VERSION} {feats.dtypes} {ks} {seed} {starts} {content_digest(feats)}"
    root = f"{models_dir or shared_root(spark) + '/courtline-models'}/{hashlib.sha256(settings.encode()).hexdigest()[:32]}"
    build = last_build(spark, root)
    if build is None:
        build = next_build(spark, root, None)
        _learn(build, feats, ks, seed, starts)
        build.publish()
    return StyleModel(feats, build)


def team_styles(spark: SparkSession, tables_dir: str, **kw) -> StyleModel:
    return fit_styles(season_features(spark, tables_dir), **kw)


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = season_features(spark, tables_dir)
    return C.standardized_long(features, feature_columns(features))


def kmeans_fit(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Best of ten seeded k-means fits for one k, with distances to cluster means and inertia."""
    feats = materialize(season_features(spark, tables_dir))
    vectors = style_vectors(feats)
    fit = C.fit_kmeans_grid(vectors, [k])[k]
    d = materialize(C.cluster_distances(C.assign(vectors, fit)))
    inertia = d.agg(F.sum("distance_sq")).first()[0]
    return d.withColumn("inertia", F.lit(inertia))


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = materialize(season_features(spark, tables_dir))
    vectors = style_vectors(feats)
    return C.project(vectors, C.pca_loadings(vectors))


def select_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette and inertia of every k that the number of team-seasons allows, possibly none."""
    return team_styles(spark, tables_dir).scores


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selected k and its silhouette; both null with too few team-seasons to cluster."""
    selected = select_k(spark, tables_dir).where("selected")
    return selected.agg(F.first("k").alias("k"), F.first("silhouette").alias("silhouette"))


def sampled_silhouette(spark: SparkSession, tables_dir: str, sample_rows: int = 500, k: int = 3) -> DataFrame:
    """Silhouette of a clustering into ``k``, estimated from a sample of points; all pairs are never compared."""
    vectors = style_vectors(materialize(season_features(spark, tables_dir)))
    assigned = C.assign(vectors, C.fit_kmeans_grid(vectors, [k])[k])
    return C.sampled_silhouette(C.labeled_points([materialize(assigned)]), sample_rows=sample_rows)


def cluster_z_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_styles(spark, tables_dir).profile


def style_labels_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_styles(spark, tables_dir).labels


def attach_styles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_styles(spark, tables_dir).attached().select(
        "season", "team", "cluster", "style_name", "key_traits")


def cluster_team_styles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole clustering job, with its outputs written for later insights.

    Writes assignments with features (CSV and a catalog table), the style
    labels (CSV) and silhouette and inertia per k (CSV). Returns
    ``season, team, cluster, pc1, pc2``.
    """
    out = out_dir or new_run_dir(spark, "cluster_team_styles")
    m = team_styles(spark, tables_dir)
    pcs = C.project(m.assignments, m.loadings)
    result = m.assignments.select("season", "team", "cluster").join(pcs, ["season", "team"])
    clusters = m.features.join(result, ["season", "team"])
    ensure_database(spark, f"{out}/catalog")
    table = publish_table(clusters, "team_season_clusters", f"{out}/catalog/team_season_clusters")
    published = spark.table(table)
    write_csv(published, f"{out}/csv/team_season_clusters")
    write_csv(m.labels, f"{out}/csv/cluster_style_labels")
    write_csv(m.scores, f"{out}/csv/k_selection")
    return published.select("season", "team", "cluster", "pc1", "pc2")


FIRST_NEW_SEASON = "2015-2016"


def label_new_season_styles(spark: SparkSession, tables_dir: str, first_new_season: str = FIRST_NEW_SEASON,
                            models_dir: str | None = None) -> DataFrame:
    """Place every team-season in the playing styles learnt from the seasons before ``first_new_season``.

    Later seasons never change what was learnt, and so no other row either.
    """
    features = materialize(season_features(spark, tables_dir))
    is_new = F.col("season") >= first_new_season
    model = fit_styles(features.where(~is_new), models_dir=models_dir)
    return model.place(features).join(F.broadcast(model.labels), "cluster", "left").select(
        "season", "team", is_new.alias("is_new"), "cluster", "style_name", "distance")
