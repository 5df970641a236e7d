"""The stored style model is learnt once, places later seasons, and feeds the insight jobs; small cases are worked by hand."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators import clustering as C
from courtline.operators.quality import ContractViolation, input_contract, verify_advanced_stats
from courtline.plans import insights, styles
from courtline.plans.cleaning import clean_team_table
from courtline.sources.sinks import read_csv


@pytest.fixture
def no_learning(monkeypatch):
    return lambda: monkeypatch.setattr(C, "fit_kmeans_grid", lambda *a, **k: pytest.fail("learnt again"))


def test_new_seasons_are_placed_without_learning(spark, sf001, tmp_path, no_learning, monkeypatch):
    features = styles.materialize(styles.season_features(spark, sf001))
    monkeypatch.setattr(styles, "season_features", lambda *a: features)
    got = styles.label_new_season_styles(spark, sf001, models_dir=str(tmp_path)).toPandas()
    no_learning()
    # Other new seasons change neither the model nor any row before them.
    odd = features.withColumn("TS_pct", F.when(F.col("season") >= "2015-2016", 9.0).otherwise(F.col("TS_pct")))
    monkeypatch.setattr(styles, "season_features", lambda *a: odd)
    again = styles.label_new_season_styles(spark, sf001, models_dir=str(tmp_path)).toPandas()
    old = lambda d: d[~d["is_new"]].sort_values(["season", "team"]).reset_index(drop=True)
    assert old(got).equals(old(again)) and not got.equals(again)

    columns = styles.feature_columns(features)
    pdf = features.toPandas().merge(got, on=["season", "team"])
    past = pdf[~pdf["is_new"]]
    x = pdf[columns].astype(float)
    spread = past[columns].astype(float).std(ddof=0).replace(0, math.inf)
    z = ((x - past[columns].astype(float).mean()) / spread).fillna(0).to_numpy()
    centres = {k: z[(~pdf["is_new"] & (pdf["cluster"] == k)).to_numpy()].mean(0) for k in past["cluster"].unique()}
    distances = np.stack([np.linalg.norm(z - centres[k], axis=1) for k in sorted(centres)], axis=1)
    assert np.allclose(pdf["distance"], distances.min(1)) and pdf["is_new"].any()
    assert np.allclose(distances[np.arange(len(pdf)), pdf["cluster"].map(sorted(centres).index)], distances.min(1))
    assert got.groupby("cluster")["style_name"].nunique().max() == 1


def test_jobs_share_one_model_and_their_outputs_are_whole(spark, sf001, tmp_path, no_learning):
    clusters = styles.cluster_team_styles(spark, sf001, f"{tmp_path}/styles")
    no_learning()
    report = {r.table_name: r for r in insights.insights_report(spark, sf001, f"{tmp_path}/insights").collect()}
    assert set(report) == {"insights_trends", "insights_leaders", "insights_clusters", "insights_outliers"}
    model = styles.team_styles(spark, sf001)
    n = model.features.count()
    assert clusters.count() == n and clusters.where("pc1 is null or cluster is null").isEmpty()
    for name, want in (("k_selection", model.scores), ("cluster_style_labels", model.labels)):
        got = read_csv(spark, f"{tmp_path}/styles/csv/{name}", want)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    profile = spark.read.option("header", True).csv(report["insights_clusters"].path)
    assert profile.agg(F.sum("team_count")).first()[0] == n
    assert all(spark.read.option("header", True).csv(r.path).count() == r.rows for r in report.values())

    counts = insights.record_counts(spark, sf001).first()
    assert counts.rows_before == counts.rows_after == n and counts.clusters == model.best_k
    assert counts.teams == model.features.select("team").distinct().count()
    sizes = {r.cluster: r.rows for r in insights.cluster_distribution(spark, sf001).collect()}
    assert sizes == {r[0]: r[1] for r in model.assignments.groupBy("cluster").count().collect()}
    outliers = insights.zscore_outliers(spark, sf001).groupBy("metric").count().collect()
    assert sorted(map(tuple, insights.outlier_counts(spark, sf001).collect())) == sorted(map(tuple, outliers))


def test_too_few_seasons_have_no_style(spark, tmp_path, monkeypatch):
    few = spark.createDataFrame([("2001-2002", "AAA", 1.0), ("2020-2021", "AAA", 2.0)], "season string, team string, TS_pct double")
    monkeypatch.setattr(styles, "season_features", lambda *a: few)
    rows = styles.label_new_season_styles(spark, "unused", models_dir=str(tmp_path)).collect()
    assert {tuple(r) for r in rows} == {("2001-2002", "AAA", False, None, None, None), ("2020-2021", "AAA", True, None, None, None)}
    assert {r.cluster for r in styles.fit_styles(few, models_dir=str(tmp_path)).attached().collect()} == {None}


def test_input_contract_failures(spark):
    rows = spark.createDataFrame([], "season string, game_id long")
    assert {r.check: r.passed for r in input_contract(rows).collect()} == {
        "not_empty": False, "has_season": True, "has_game_id": True, "has_player_team_abbr": False}
    with pytest.raises(ContractViolation, match="not_empty"):
        input_contract(rows, raising=True)


def test_wrong_stored_rates_are_counted(spark, sf001):
    clean = clean_team_table(spark, sf001).where("game_id is not null and ts_pct is not null and efg_pct is not null").orderBy("game_id").limit(20).cache()
    games = [r[0] for r in clean.select("game_id").orderBy("game_id").limit(3).collect()]
    wrong = clean.withColumns({
        "ts_pct": F.when(F.col("game_id").isin(games[:2]), F.col("ts_pct") + 0.1).otherwise(F.col("ts_pct")),
        "efg_pct": F.when(F.col("game_id") != games[2], F.col("efg_pct"))})
    got = {r.metric: r.mismatches for r in verify_advanced_stats(wrong).collect() if r.mismatches}
    assert got == {"ts_pct": 2, "efg_pct": 1}
