"""Laws the clustering jobs must satisfy on the feed tables, checked against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators import clustering as C
from courtline.operators import stats as ST
from courtline.plans import styles


@pytest.fixture(scope="module")
def model(spark, sf001):
    return styles.team_styles(spark, sf001)


def test_kmeans_fit_is_a_fixed_point(spark, sf001):
    got = styles.kmeans_fit(spark, sf001, k=3)
    assert got.columns == ["season", "team", "cluster", "distance_sq", "inertia"]
    pdf = got.toPandas()
    assert set(pdf["cluster"]) == {0, 1, 2}
    assert pdf["inertia"].nunique() == 1
    assert pdf["inertia"].iloc[0] == pytest.approx(pdf["distance_sq"].sum(), rel=1e-9)
    feats = styles.season_features(spark, sf001)
    vec = C.standardized_vectors(feats, [c for c in feats.columns if c not in ("season", "team")])
    x = vec.select("season", "team", "z").toPandas().merge(pdf, on=["season", "team"])
    z = np.stack(x["z"].to_numpy())
    lab = x["cluster"].to_numpy()
    means = np.stack([z[lab == k].mean(0) for k in range(3)])
    d = ((z[:, None, :] - means[None]) ** 2).sum(-1)
    assert np.allclose(d[np.arange(len(z)), lab], x["distance_sq"], atol=1e-9)
    assert (d[np.arange(len(z)), lab] <= d.min(1) + 1e-9).all()


def test_select_k_and_silhouette(model):
    scores = model.scores.toPandas()
    assert list(scores["k"]) == [3, 4, 5, 6]
    assert scores["selected"].sum() == 1
    best = scores.loc[scores["selected"]].iloc[0]
    top = scores["silhouette"].max()
    assert best["silhouette"] == top and best["k"] == scores.loc[scores["silhouette"] == top, "k"].min()
    assert model.best_k == best["k"]
    assert model.assignments.select("cluster").distinct().count() == model.best_k


def test_outliers_match_brute_force(model):
    attached = model.attached()
    got = ST.zscore_outliers(attached).toPandas()
    pdf = attached.toPandas()
    expect = set()
    for m in ("TS_pct", "eFG_pct", "pace_proxy", "REB_per_game", "OREB_per_game", "AST_to_TOV",
              "STL_per_game", "BLK_per_game"):
        v = pdf[["season", "team", m]].dropna()
        if len(v) < 3 or v[m].nunique() == 1:
            continue
        z = (v[m] - v[m].mean()).abs() / v[m].std(ddof=1)
        expect |= {(s, t, m) for s, t, zz in zip(v["season"], v["team"], z) if zz > 2.5}
    assert set(zip(got["season"], got["team"], got["metric"])) == expect


def test_sampled_silhouette_estimates_exact(model):
    pts = C.labeled_points([model.assignments])
    exact = C.silhouettes(pts, 1).first()["silhouette"]
    est = C.sampled_silhouette(pts, sample_rows=10_000).first()
    assert est["sample_points"] == est["points"]
    assert est["silhouette"] == pytest.approx(exact, abs=1e-9)
    part = C.sampled_silhouette(pts, sample_rows=60).first()
    assert 0 < part["sample_points"] < part["points"]
    assert abs(part["silhouette"] - exact) < 0.15


def test_pca_projection_columns(spark, sf001):
    pcs = styles.pca_projection(spark, sf001)
    assert pcs.columns == ["season", "team", "pc1", "pc2"]
    var = pcs.agg(F.var_pop("pc1"), F.var_pop("pc2")).first()
    assert var[0] >= var[1] > 0
