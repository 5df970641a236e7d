"""Clustering invariants checked against NumPy brute force."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from courtline.operators import clustering as C


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(0)
    centres = np.array([[0, 0, 0], [6, 6, 0], [0, 6, 6]], dtype=float)
    pts = np.vstack([c + rng.normal(0, 0.7, size=(20, 3)) for c in centres])
    rows = [(f"s{i}", f"t{i % 7}", *map(float, p)) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "season string, team string, a double, b double, c double")


def test_standardize_population(spark):
    df = spark.createDataFrame([("s", str(i), float(v), 1.0) for i, v in enumerate((0, 1, 4, 6))],
                               "season string, team string, x double, k double")
    stats = C.FeatureStats.fit(df, ["x", "k"])
    assert stats.mean["x"] == pytest.approx(2.75) and stats.std["x"] == pytest.approx(2.384848, abs=1e-6)
    long = {(r["team"], r["feature"]): r["z"] for r in C.standardized_long(df, ["x", "k"]).collect()}
    assert long[("0", "k")] == 0.0 and long[("0", "x")] == pytest.approx(-2.75 / 2.384848, abs=1e-6)


def test_kmeans_fixed_point_and_silhouette(spark, blobs):
    vectors = C.standardized_vectors(blobs, ["a", "b", "c"]).cache()
    fits = C.fit_kmeans_grid(vectors, [2, 3], starts=3)
    assigned = C.assign(vectors, fits[3]).toPandas()
    x = np.stack(assigned["z"].to_numpy())
    lab = assigned["cluster"].to_numpy()
    means = np.stack([x[lab == k].mean(0) for k in range(3)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), lab] <= d.min(1) + 1e-9).all()
    assert len(set(lab)) == 3
    # Exact silhouette against brute force.
    points = C.labeled_points([C.assign(vectors, fits[2]), C.assign(vectors, fits[3])])
    got = {r["k"]: r["silhouette"] for r in C.silhouettes(points, 2, chunk_rows=25).collect()}
    for k in (2, 3):
        a = C.assign(vectors, fits[k]).toPandas()
        xs, ls = np.stack(a["z"].to_numpy()), a["cluster"].to_numpy()
        dist = np.sqrt(((xs[:, None] - xs[None]) ** 2).sum(-1))
        s = []
        for i in range(len(xs)):
            own = ls == ls[i]
            if own.sum() == 1:
                s.append(0.0)
                continue
            ai = dist[i, own].sum() / (own.sum() - 1)
            bi = min(dist[i, ls == c].mean() for c in set(ls) if c != ls[i])
            s.append((bi - ai) / max(ai, bi))
        assert got[k] == pytest.approx(np.mean(s), abs=1e-9)


def test_silhouette_two_clusters_example(spark):
    pts = spark.createDataFrame([("a", [0.0], [0]), ("b", [1.0], [0]), ("c", [4.0], [1]), ("d", [6.0], [1])],
                                "id string, z array<double>, labels array<int>")
    assert C.silhouettes(pts, 1).first()["silhouette"] == pytest.approx(0.653734, abs=1e-6)


def test_pca_matches_svd(spark, blobs):
    vectors = C.standardized_vectors(blobs, ["a", "b", "c"]).cache()
    pc = C.pca_loadings(vectors)
    x = np.stack(vectors.toPandas()["z"].to_numpy())
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    top = v[:, np.argsort(w)[::-1][:2]]
    for j in range(2):
        assert abs(abs(pc[:, j] @ top[:, j]) - 1) < 1e-6
        assert pc[np.argmax(np.abs(pc[:, j])), j] > 0
    proj = C.project(vectors, pc).toPandas()
    assert np.allclose(proj[["pc1", "pc2"]].to_numpy(), x @ pc, atol=1e-9)


def _invented_seasons(spark, count):
    """Two kinds of teams, far apart in every feature."""
    from courtline.operators.features import FEATURES

    rows = [(f"S{i}", "T", *[float((i % 2) * 10 + ((i * 7 + k * 3) % 5) / 5 + k) for k in range(len(FEATURES))]) for i in range(count)]
    return spark.createDataFrame(rows, ["season", "team", *FEATURES])


def test_styles_do_not_depend_on_row_order(spark, tmp_path):
    from courtline.plans.styles import fit_styles

    feats = _invented_seasons(spark, 12)
    found = []
    for k, rows in enumerate((feats, feats.orderBy("season", ascending=False).repartition(5))):
        model = fit_styles(rows, k_range=(2, 3), models_dir=f"{tmp_path}/{k}")
        assert model.scores.where("selected").select("k").collect() == [(2,)]
        assert C.project(model.assignments, model.loadings).count() == 12
        found.append({r["season"]: r["cluster"] for r in model.assignments.collect()})
    assert found[0] == found[1] and len({found[0][f"S{i}"] for i in range(0, 12, 2)}) == 1


def test_too_few_seasons_give_no_clustering(spark, monkeypatch):
    from courtline.plans import styles

    monkeypatch.setattr(styles, "season_features", lambda spark, tables_dir: _invented_seasons(spark, 3))
    assert styles.select_k(spark, "unused").count() == 0
    assert styles.silhouette_score(spark, "unused").collect() == [(None, None)]


def test_silhouette_with_a_singleton_cluster(spark):
    # Cluster 1 holds one point: its score is 0; the others are scored as usual.
    pts = spark.createDataFrame([("a", [0.0], [0]), ("b", [1.0], [0]), ("c", [10.0], [1])],
                                "id string, z array<double>, labels array<int>")
    s = C.silhouettes(pts, 1).first()["silhouette"]
    # a: own 1, other 10; b: own 1, other 9; c: alone.
    assert s == pytest.approx(((10 - 1) / 10 + (9 - 1) / 9 + 0.0) / 3, abs=1e-12)


def test_every_label_is_used_if_rows_allow_it(spark):
    # Many equal rows and few others: a start that picks equal rows leaves labels without rows.
    points = [[0.0, 0.0]] * 60 + [[5.0, 0.0], [0.0, 5.0], [5.0, 5.0]]
    rows = spark.createDataFrame([(f"S{i}", "T", p) for i, p in enumerate(points)], "season string, team string, z array<double>")
    vectors = rows.withColumn("features", array_to_vector("z")).cache()
    fits = C.fit_kmeans_grid(vectors, [4, 5], starts=2)
    assert C.assign(vectors, fits[4]).select("cluster").distinct().count() == 4 and fits[4].cost == 0
    assert fits[5].cost == 0, "four distinct rows cannot use five labels"
