"""Standardisation, k-means, silhouette and PCA over team-season features.

Team-season rows are bounded by teams times seasons, not by the size of the
feeds, so the fitted objects here are small; the work still runs as Spark
jobs over a checkpointed feature table. Model parameters (means, centres,
loadings) come back to the driver the way MLlib estimators return them, and
are applied to the rows as JVM expressions.
"""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.reshape import metrics_long

# Functions here run inside Python workers; ship them by value so executors
# need only pandas and NumPy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

KEYS = ("season", "team")
SEED = 42
STARTS = 10
MAX_ITER = 300
ROUNDS_OF_STARTS = 3
K_RANGE = (3, 6)
# Points scored per broadcast chunk in the silhouette, and rows of the distance matrix that a task holds at once.
SILHOUETTE_CHUNK_ROWS = 20_000
ANCHORS_PER_BLOCK = 1_000


# ---------------------------------------------------------------- standardisation

@dataclass
class FeatureStats:
    """Mean, population std and range of each feature over all rows."""

    columns: list[str]
    mean: dict[str, float | None]
    std: dict[str, float | None]
    constant: dict[str, bool]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "FeatureStats":
        aggs = []
        for c in columns:
            v = F.col(c).cast("double")
            aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}"),
                     F.min(v).alias(f"lo_{c}"), F.max(v).alias(f"hi_{c}")]
        row = df.agg(*aggs).first()
        return cls(
            columns=list(columns),
            mean={c: row[f"m_{c}"] for c in columns},
            std={c: row[f"s_{c}"] for c in columns},
            constant={c: row[f"lo_{c}"] is None or row[f"lo_{c}"] == row[f"hi_{c}"] for c in columns},
        )

    def z(self, c: str, constant_as: float | None = 0.0) -> Column:
        """Population z of column ``c``; a null value stays null; a constant column gives ``constant_as``."""
        if self.constant[c] or not self.std[c]:
            return F.when(F.col(c).isNotNull(), F.lit(constant_as).cast("double"))
        return (F.col(c).cast("double") - F.lit(self.mean[c])) / F.lit(self.std[c])


def standardized_long(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (season, team, feature): value and population z (constant features give 0)."""
    stats = (
        metrics_long(features, list(KEYS), columns, name="feature")
        .groupBy("feature")
        .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
             F.min("value").alias("lo"), F.max("value").alias("hi"))
    )
    long = metrics_long(features, list(KEYS), columns, drop_nulls=False, name="feature")
    z = F.when(F.col("value").isNull(), F.lit(None).cast("double")).when(
        F.col("lo") == F.col("hi"), F.lit(0.0)
    ).otherwise((F.col("value") - F.col("mean")) / F.col("std"))
    return long.join(F.broadcast(stats), "feature", "left").select(
        *KEYS, "feature", "value", z.alias("z")
    )


def standardized_vectors(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``season, team, z`` (array of z per feature, null as 0) and ``features`` (ML vector)."""
    stats = FeatureStats.fit(features, columns)
    z = F.array(*[F.coalesce(stats.z(c), F.lit(0.0)) for c in columns])
    return features.select(*KEYS, z.alias("z")).withColumn("features", array_to_vector("z"))


# ---------------------------------------------------------------- k-means

@dataclass
class KMeansFit:
    k: int
    model: KMeansModel
    cost: float


def _fit_one(vectors: DataFrame, k: int, seed: int, max_iter: int) -> KMeansFit:
    # tol=0 runs Lloyd steps until no centre moves, so the result is a fixed point.
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features",
                predictionCol="cluster")
    model = km.fit(vectors)
    if model.summary.numIter >= max_iter:
        log.warning("k-means (k=%d, seed=%d) stopped at %d iterations before converging", k, seed, max_iter)
    return KMeansFit(k, model, float(model.summary.trainingCost))


def fit_kmeans_grid(
    vectors: DataFrame,
    ks: Sequence[int],
    seed: int = SEED,
    starts: int = STARTS,
    max_iter: int = MAX_ITER,
    parallelism: int = 8,
) -> dict[int, KMeansFit]:
    """Best of ``starts`` seeded fits for each k: the lowest inertia among those that use all k labels.

    If none does, further starts follow. Rows with fewer than k distinct vectors
    cannot use k labels; then the lowest inertia wins alone.

    Fits are independent Spark jobs, so they are submitted from a thread
    pool and share the cluster instead of running one after another.
    ``vectors`` should be checkpointed or cached by the caller.
    """
    best: dict[int, KMeansFit] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for attempt in range(ROUNDS_OF_STARTS):
            left = [k for k in ks if k not in best or not uses_every_label(best[k])]
            jobs = [(k, seed + attempt * starts + i) for k in left for i in range(starts)]
            found = sorted(pool.map(lambda job: _fit_one(vectors, *job, max_iter), jobs), key=lambda f: f.cost)
            for k in left:
                own = [f for f in found if f.k == k]
                best[k] = next(filter(uses_every_label, own), best.get(k, own[0]))
    return best


def uses_every_label(fit: KMeansFit) -> bool:
    sizes = fit.model.summary.clusterSizes
    return len(sizes) == fit.k and all(sizes)


def assign(vectors: DataFrame, fit: KMeansFit) -> DataFrame:
    """``season, team, z, cluster`` for one fit."""
    return fit.model.transform(vectors).select(*KEYS, "z", F.col("cluster").cast("int"))


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)


def cluster_means(assigned: DataFrame) -> DataFrame:
    """``cluster, mean``: element-wise mean vector of each cluster's ``z``.

    Averages per (cluster, position), so only k x d numbers are ever grouped.
    """
    per_pos = assigned.select("cluster", F.posexplode("z").alias("pos", "v")).groupBy(
        "cluster", "pos").agg(F.avg("v").alias("m"))
    return per_pos.groupBy("cluster").agg(
        F.array_sort(F.collect_list(F.struct("pos", "m"))).alias("__s")
    ).select("cluster", F.transform("__s", lambda e: e["m"]).alias("mean"))


def cluster_distances(assigned: DataFrame) -> DataFrame:
    """``season, team, cluster, distance_sq``: squared distance to the mean of the row's cluster.

    Means are recomputed from the assignments (k small rows, broadcast).
    """
    means = cluster_means(assigned)
    return assigned.join(F.broadcast(means), "cluster").select(
        *KEYS, "cluster", squared_distance(F.col("z"), F.col("mean")).alias("distance_sq")
    )


# ---------------------------------------------------------------- silhouette

def _distance_sums(anchors: pd.DataFrame, n_labelings: int):
    """mapInPandas body: per (anchor, labeling, cluster), sum and count of distances.

    Distances are computed for a block of anchors at a time, which bounds the matrix.
    """
    blocks = [(anchors["id"].to_numpy()[i:i + ANCHORS_PER_BLOCK], np.stack(anchors["z"].to_numpy()[i:i + ANCHORS_PER_BLOCK]))
              for i in range(0, len(anchors), ANCHORS_PER_BLOCK)]

    def run(batches):
        for b in batches:
            if b.empty:
                continue
            x = np.stack(b["z"].to_numpy())
            labels = np.stack(b["labels"].to_numpy())
            for ids, a in blocks:
                d = np.sqrt(np.maximum((a ** 2).sum(1)[:, None] + (x ** 2).sum(1)[None, :] - 2 * a @ x.T, 0.0))
                for j in range(n_labelings):
                    for c in np.unique(labels[:, j]):
                        m = labels[:, j] == c
                        yield pd.DataFrame({"anchor": ids, "labeling": j, "cluster": int(c), "dist_sum": d[:, m].sum(1), "n": int(m.sum())})
    return run


def _silhouette_scores(points: DataFrame, anchors: DataFrame, n_labelings: int,
                       chunk_rows: int) -> DataFrame:
    """Per (anchor, labeling): silhouette score of each anchor against all points.

    ``points`` and ``anchors`` have ``id, z, labels``. Anchors are scored in
    chunks of at most ``chunk_rows``; each chunk is broadcast and every point
    partition adds its distance sums per cluster, so no task holds more than
    one chunk and one partition, and no pair of points becomes a row.
    """
    n_anchor = anchors.count()
    chunks = max(1, math.ceil(n_anchor / chunk_rows))
    schema = "anchor string, labeling int, cluster int, dist_sum double, n long"
    parts = []
    for j in range(chunks):
        chunk = anchors.where(F.pmod(F.xxhash64("id"), F.lit(chunks)) == j) if chunks > 1 else anchors
        pdf = chunk.select("id", "z").toPandas()
        parts.append(points.select("z", "labels").mapInPandas(_distance_sums(pdf, n_labelings), schema))
    sums = reduce(DataFrame.unionByName, parts).groupBy("anchor", "labeling", "cluster").agg(
        F.sum("dist_sum").alias("dist_sum"), F.sum("n").alias("n"))
    own = anchors.select(
        F.col("id").alias("anchor"),
        F.posexplode("labels").alias("labeling", "own"),
    )
    j = sums.join(own, ["anchor", "labeling"])
    per = j.groupBy("anchor", "labeling").agg(
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("n"))).alias("n_own"),
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("dist_sum"))).alias("sum_own"),
        F.min(F.when(F.col("cluster") != F.col("own"), F.col("dist_sum") / F.col("n"))).alias("b"),
    )
    a = F.try_divide(F.col("sum_own"), F.col("n_own") - 1)
    denom = F.greatest(a, F.col("b"))
    score = (
        F.when(F.col("n_own") <= 1, F.lit(0.0))
        .when(F.col("b").isNull(), F.lit(None).cast("double"))
        .when(denom == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("b") - a, denom))
    )
    return per.select("anchor", "labeling", score.alias("score"))


def labeled_points(assignments: Sequence[DataFrame]) -> DataFrame:
    """Join several assignments of the same rows into ``id, z, labels`` (one label per assignment)."""
    base = None
    for i, a in enumerate(assignments):
        a = a.select(F.concat_ws("|", *KEYS).alias("id"), "z", F.col("cluster").alias(f"__l{i}"))
        base = a if base is None else base.join(a.drop("z"), "id")
    return base.select("id", "z", F.array(*[f"__l{i}" for i in range(len(assignments))]).alias("labels"))


def silhouettes(points: DataFrame, n_labelings: int, chunk_rows: int = SILHOUETTE_CHUNK_ROWS) -> DataFrame:
    """Exact mean Euclidean silhouette per labeling: ``labeling, k, silhouette``.

    Defined for 2 <= k <= n - 1; otherwise null.
    """
    scores = _silhouette_scores(points, points, n_labelings, chunk_rows)
    ks = points.select(F.posexplode("labels").alias("labeling", "c")).groupBy("labeling").agg(
        F.count_distinct("c").alias("k"), F.count(F.lit(1)).alias("n"))
    mean = scores.groupBy("labeling").agg(F.avg("score").alias("s"))
    valid = (F.col("k") >= 2) & (F.col("k") <= F.col("n") - 1)
    return ks.join(mean, "labeling", "left").select(
        "labeling", F.col("k").cast("int").alias("k"),
        F.when(valid, F.col("s")).alias("silhouette"))


def sampled_silhouette(points: DataFrame, sample_rows: int = 2_000, seed: int = SEED,
                       chunk_rows: int = SILHOUETTE_CHUNK_ROWS) -> DataFrame:
    """Silhouette estimated from a hash-chosen sample of points scored against all points.

    Work is linear in the number of points. Returns ``k, points, sample_points, silhouette``.
    """
    n = points.count()
    frac = min(1.0, sample_rows / max(n, 1))
    bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000))
    anchors = points.where(bucket < F.lit(int(round(frac * 1_000_000))))
    scores = _silhouette_scores(points, anchors, 1, chunk_rows)
    k = points.select(F.col("labels")[0].alias("c")).agg(F.count_distinct("c")).first()[0]
    return scores.agg(
        F.lit(k).cast("int").alias("k"),
        F.lit(n).cast("bigint").alias("points"),
        F.count(F.lit(1)).alias("sample_points"),
        F.avg("score").alias("silhouette"),
    )


# ---------------------------------------------------------------- PCA

def pca_loadings(vectors: DataFrame, k: int = 2) -> np.ndarray:
    """d x k unit eigenvectors of the covariance, each signed so its largest entry is positive."""
    model = PCA(k=k, inputCol="features", outputCol="__pca").fit(vectors)
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        if pc[np.argmax(np.abs(pc[:, j])), j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def project(vectors: DataFrame, loadings: np.ndarray) -> DataFrame:
    """``season, team, pc1, pc2``: coordinates of each standardised row on the loadings."""
    def dot(v: np.ndarray) -> Column:
        w = F.array(*[F.lit(float(x)) for x in v])
        return F.aggregate(F.zip_with(F.col("z"), w, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)

    return vectors.select(*KEYS, *[dot(loadings[:, j]).alias(f"pc{j + 1}") for j in range(loadings.shape[1])])
