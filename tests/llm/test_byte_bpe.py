import hashlib
import random

import pytest

from courtline.llm import byte_bpe


@pytest.fixture(scope="module")
def bpe(tokenizer_dir):
    return byte_bpe.encoding(byte_bpe.read_ranks(f"{tokenizer_dir}/{byte_bpe.RANK_FILE}"))


def test_stitched_pieces_encode_like_the_whole_text(bpe):
    rng = random.Random(5)
    alphabet = ["a", "don't", " ", "  ", "\n\n", "\t", "é", "12", "!?", "'s", "語", "\x1c", " ", "zz" * 40]
    for _ in range(200):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(400)))
        parts = list(byte_bpe.pieces(text, chunk=60, overlap=25))
        assert "".join(parts) == text
        assert [i for p in parts for i in bpe.encode_ordinary(p)] == bpe.encode_ordinary(text)


def test_endless_words_and_blank_texts_are_one_piece(bpe):
    for text in ("x" * 5000, " " * 5000):
        assert "".join(byte_bpe.pieces(text, chunk=100, overlap=10)) == text
        assert [i for p in byte_bpe.pieces(text, 100, 10) for i in bpe.encode_ordinary(p)] == bpe.encode_ordinary(text)


def test_round_trip_with_nulls_repeated_rows_and_extra_columns(spark, tokenizer_dir, bpe):
    rows = [(1, "Hello there, <|endoftext|>", 1), (1, "Hello there, <|endoftext|>", 1), (2, None, None), (3, "", 0),
            (None, "naïve 語\n\n", 2), (4, "word " * 40_000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    path = f"{tokenizer_dir}/{byte_bpe.RANK_FILE}"
    out = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert sorted((r.doc_id or 0, bytes(r.bytes).decode(), r.ids) for r in out) == sorted(
        (d or 0, t or "", bpe.encode_ordinary(t or "")) for d, t, _ in rows)
    assert byte_bpe.encode(docs.limit(0), path).count() == 0


def test_digests_of_tokenised_documents(spark, sf001, bpe):
    got = {r.doc_id: r for r in byte_bpe.tokenised_documents(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    assert len(got) == len(docs)
    for doc in docs:
        ids = bpe.encode_ordinary(doc.text or "")
        row = got[doc.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()
