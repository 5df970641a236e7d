import zlib

from courtline.llm import quality_votes


def test_held_out_labels_are_predicted(spark, sf01):
    rows = {r.doc_id: r for r in quality_votes.document_quality(spark, sf01).collect()}
    docs = spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert len(rows) == docs
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows.values())
    labels = [r for r in spark.read.parquet(f"{sf01}/labels.parquet").collect() if rows[r.doc_id].held_out]
    for mark, least in ((1, 0.97), (0, 0.8)):
        own = [rows[r.doc_id].predicted == mark for r in labels if r.quality == mark]
        assert sum(own) / len(own) >= least


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "good prose here", 1), (2, None, 1), (3, "", 1), (3, "", 1), (None, "BAD!! BAD!!", 1), (4, "x" * 200_000, 1)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (None, 0), (4, 0), (4, 0), (3, None)], "doc_id long, quality int")
    rows = quality_votes.score(docs, quality_votes.fit(docs, labels)).collect()
    assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in rows if r.doc_id in (2, 3)} == {0.0}
    voters = quality_votes.fit(docs.limit(0), labels)
    assert quality_votes.score(docs, voters).where("doc_id = 1").first().score == 0.5
    assert quality_votes.score(docs.limit(0), voters).count() == 0
