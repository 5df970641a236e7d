import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm import token_counts

ODD_TEXTS = ["", "Hello there, it's  me\n\n", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "naïve 語 – “quoted” ٣٤", "  \x85\x1c\x00 x", "ab " * 60_000]


def whole_counts(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_those_of_whole_texts(tokenizer_dir, name):
    path, rng = f"{tokenizer_dir}/{name}", random.Random(3)
    signs = [*map(chr, range(256)), "<|endoftext|>", "語", "don't ", "  ", "word", "\n\n", " 12"]
    texts = ODD_TEXTS + ["".join(rng.choices(signs, k=40)) for _ in range(2000)]
    with open(path, encoding="utf-8") as file:
        count = token_counts.counter(file.read())
    assert [count(t) for t in texts] == whole_counts(path, texts)


def test_only_new_texts_are_encoded(spark, tokenizer_dir, tmp_path):
    path, cache = f"{tokenizer_dir}/{token_counts.TOKENIZER_FILE}", f"{tmp_path}/counts"
    texts = [None, *ODD_TEXTS, "Hello", "Hello", "Hello"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, digest string")
    stored_rows = lambda: spark.read.parquet(cache).count()

    first = token_counts.with_token_counts(docs.where("doc_id < 9"), path, cache).collect()
    assert stored_rows() == len({t or "" for t in texts[:9]})
    second = token_counts.with_token_counts(docs, path, cache).orderBy("doc_id").collect()
    assert stored_rows() == len({t or "" for t in texts})
    assert [r.n_tokens for r in second] == whole_counts(path, texts)
    assert {(r.doc_id, r.n_tokens, r.digest) for r in first} <= {(r.doc_id, r.n_tokens, r.digest) for r in second}

    token_counts.with_token_counts(docs, f"{tokenizer_dir}/word_bpe_49k.json", cache).collect()
    assert stored_rows() == 2 * len({t or "" for t in texts}), "another tokenizer keeps its own counts"


def test_stored_counts_are_used(spark, tokenizer_dir, tmp_path):
    path, cache = f"{tokenizer_dir}/{token_counts.TOKENIZER_FILE}", f"{tmp_path}/counts"
    docs = spark.createDataFrame([(1, "Hello"), (1, "Hello")], "doc_id long, text string")
    token_counts.with_token_counts(docs, path, cache)
    spark.read.parquet(cache).withColumn("n_tokens", F.lit(77).cast("long")).write.partitionBy("tokenizer").parquet(f"{cache}-marked")
    assert [r.n_tokens for r in token_counts.with_token_counts(docs, path, f"{cache}-marked").collect()] == [77, 77]
    assert token_counts.with_token_counts(docs.limit(0), path, cache).count() == 0


def test_documents_with_limit(spark, sf001, tokenizer_dir):
    rows = token_counts.document_token_counts(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    counts = dict(zip(texts, whole_counts(f"{tokenizer_dir}/{token_counts.TOKENIZER_FILE}", texts.values())))
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        k: (len((t or "").encode()), counts[k], counts[k] > 512) for k, t in texts.items()}
