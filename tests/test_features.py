"""Team-season roll-up, trends, leaders, profiles and outliers on small worked examples."""

import pytest
from pyspark.sql import functions as F

from courtline.operators.features import team_season_features
from courtline.operators.stats import cluster_profile, zscore_outliers
from courtline.operators.trends import metric_trends, trend_leaders

# Two invented games of one team.
F1 = [
    ("2011-2012", 7, "ASH", 91.0, 33.0, 75.0, 8.0, 25.0, 17.0, 20.0, 38.0, 9.0, 29.0, 18.0, 15.0, 9.0, 3.0, -8.0),
    ("2011-2012", 8, "ASH", 97.0, 36.0, 79.0, 6.0, 19.0, 19.0, 24.0, 47.0, 14.0, 33.0, 22.0, 9.0, 4.0, 6.0, 11.0),
]
F1_SCHEMA = ("season string, game_id long, player_team_abbr string, team_score double, field_goals_made double, "
             "field_goals_attempted double, three_pointers_made double, three_pointers_attempted double, "
             "free_throws_made double, free_throws_attempted double, reb double, oreb double, dreb double, "
             "ast double, tov double, stl double, blk double, plus_minus double")


@pytest.mark.parametrize("unique", [False, True])
def test_two_games_of_one_team(spark, unique):
    row = team_season_features(spark.createDataFrame(F1, F1_SCHEMA), games_unique=unique).first().asDict()
    expect = {
        "Games": 2, "PTS_per_game": 94, "FGA_per_game": 77, "FG3A_per_game": 22, "FTA_per_game": 22,
        "pct_3PA": 44 / 154, "pct_FTA": 44 / 154, "FG_pct": 69 / 154, "FG3_pct": 14 / 44, "FT_pct": 36 / 44,
        "eFG_pct": 76 / 154, "TS_pct": 188 / (2 * (154 + 0.44 * 44)), "REB_per_game": 42.5, "OREB_per_game": 11.5,
        "DREB_per_game": 31, "AST_per_game": 20, "TOV_per_game": 12, "AST_to_TOV": 40 / 24,
        "STL_per_game": 6.5, "BLK_per_game": 4.5, "pace_proxy": 77, "plus_minus_avg": 1.5,
    }
    assert (row["season"], row["team"]) == ("2011-2012", "ASH")
    for k, v in expect.items():
        assert row[k] == pytest.approx(v, rel=1e-12), k


def test_absent_measures_count_as_zero(spark):
    df = spark.createDataFrame([("s", 1, "T", 90.0, 0.0)], "season string, game_id long, player_team_abbr string, "
                               "team_score double, field_goals_attempted double")
    row = team_season_features(df).first()
    assert row["PTS_per_game"] == 90.0 and row["TS_pct"] == 0.0 and row["AST_to_TOV"] == 0.0


def _series(spark, values):
    rows = [(f"20{10 + i}-20{11 + i}", "T", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "season string, team string, TS_pct double")


def test_trend_examples(spark):
    r = metric_trends(_series(spark, [1.0, 2.0, None, 4.0, 9.0]), ["TS_pct"]).first()
    assert (r["yoy_delta"], r["seasons_count"]) == (8.0, 4) and r["slope"] == pytest.approx(2.6)
    r = metric_trends(_series(spark, [100.0, 1.0, 2.0, 3.0, 4.0, 5.0]), ["TS_pct"]).first()
    assert (r["yoy_delta"], r["seasons_count"]) == (-95.0, 6) and r["slope"] == pytest.approx(1.0)
    assert metric_trends(_series(spark, [None, 3.0]), ["TS_pct"]).count() == 0


def test_leaders_keep_both_categories(spark):
    rows = [(t, "TS_pct", d, None, 0.0, d, 2) for t, d in (("A", 1.0), ("B", -2.0), ("C", 0.5))]
    trends = spark.createDataFrame(rows, "team string, metric string, yoy_delta double, slope double, "
                                   "first_value double, last_value double, seasons_count long")
    got = trend_leaders(trends).groupBy("team").count().collect()
    assert sorted((r["team"], r["count"]) for r in got) == [("A", 2), ("B", 2), ("C", 2)]


def test_profile_and_outliers(spark):
    df = spark.createDataFrame([(0, "S", float(v)) for v in (1, 2, 4, 9)] + [(1, "S", 5.0)],
                               "cluster int, style_name string, TS_pct double")
    p = {r["cluster"]: r for r in cluster_profile(df).collect()}
    assert (p[0]["TS_pct_mean"], p[0]["TS_pct_median"], p[0]["team_count"]) == (4.0, 3.0, 4)
    assert p[0]["TS_pct_std"] == pytest.approx(3.559026, abs=1e-6) and p[1]["TS_pct_std"] is None
    rows = [(f"s{i}", "T", 0.0, 1.0) for i in range(9)] + [("s9", "T", 10.0, 1.0)]
    f = spark.createDataFrame(rows, "season string, team string, TS_pct double, eFG_pct double")
    out = zscore_outliers(f).collect()
    assert len(out) == 1 and out[0]["metric"] == "TS_pct"
    assert out[0]["z_score"] == pytest.approx(2.846050, abs=1e-6)


def test_measure_mapping(spark):
    df = spark.createDataFrame([("s", 1, "T", 90.0)], "season string, game_id long, player_team_abbr string, points double")
    row = team_season_features(df, measures={"PTS": "points"}).first()
    assert row["PTS_per_game"] == 90.0
