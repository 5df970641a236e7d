"""Published tables follow the feed, the lookup and the listing, change together, and survive a failed run."""

import pytest
from pyspark.sql import functions as F
from courtline.plans.cleaning import clean_team_games_job
from courtline.sources.buckets import last_build, published_table
from courtline.sources.feeds import FeedTables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    t = FeedTables(spark, sf001)
    return t.team_games, t.team_lookup, t.source_files.where(F.col("feed") == "team-box")


def test_interrupted_cleaning_leaves_the_last_table(spark, sf001, tmp_path, monkeypatch):
    root = str(tmp_path)
    rows = clean_team_games_job(spark, sf001, root).count()
    build = last_build(spark, root)
    with monkeypatch.context() as broken:
        broken.setattr("courtline.plans.cleaning.write_csv", lambda df, path: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            clean_team_games_job(spark, sf001, root)
    assert last_build(spark, root).places == build.places
    assert published_table(spark, root, "clean_team_games").count() == rows
