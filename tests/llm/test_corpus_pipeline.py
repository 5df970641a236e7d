import corpus_pipeline
from courtline.llm.decontaminate import normalised


def test_stages_filter_and_tokenise(spark, sf001):
    source = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = source.withColumnRenamed("lang", "_lang").withColumnRenamed("_lang", "lang")
    items = [normalised(r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    left = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "stage")
        rows = docs.collect()
        assert {r.doc_id for r in rows} <= left and rows
        left = {r.doc_id for r in rows}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == source.columns and all(r.n_chars == len(r.text) for r in rows)
    assert len(left) == len(rows) and all(r.n_tokens == len(r.ids) > 0 for r in rows)
    assert not any(item in normalised(r.text) for r in rows for item in items)
