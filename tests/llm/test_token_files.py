import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from courtline.llm import token_files


def whole_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, token_files.END_ID] for t in texts]


def test_words_encode_like_the_whole_text(tokenizer_dir):
    path = f"{tokenizer_dir}/{token_files.TOKENIZER_FILE}"
    words = token_files.WordTokenizer(open(path, encoding="utf-8").read())
    rng = random.Random(3)
    parts = ["Don't", " ", "\n", "\t", " ", "\x1c", "\x85", "é", " ́", "É", "ΣΑΣ", "12", "!?", "語", "<|endoftext|>", "'s", " "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += [chr(c) + "a" + chr(c) for c in range(0x21, 0x260)] + ["it's 'TIS THEY'LL x'y Ça×b"]
    for text, ids in zip(texts, whole_ids(path, texts)):
        assert np.frombuffer(words.ids(text), np.uint32).tolist() == ids[:-1]


def test_grammar_round_trip_and_saving():
    rng = np.random.default_rng(1)
    for high, size in ((3, 5000), (50, 20_000), (40_000, 1000), (2, 0), (2, 1)):
        ids = rng.integers(0, high, size).astype(np.uint32)
        symbols, rules = token_files.compress(ids, 49_408)
        assert (token_files.expand(symbols, rules, 49_408) == ids).all()
        assert token_files.expansion_lengths(rules, 49_408).tolist() == [
            len(token_files.expand(np.array([49_408 + k]), rules, 49_408)) for k in range(len(rules))]
    phrase = np.tile(np.arange(10, 30, dtype=np.uint32), 500)
    assert len(token_files.compress(phrase, 49_408)[0]) < len(phrase) / 8


def check(spark, docs, files, path):
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    ids = whole_ids(path, [t for _, t in rows])
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    got = token_files.read_token_files(files).orderBy("start").collect()
    assert [(r.doc_id, r.start, bytes(r.ids)) for r in got] == [
        (key, at, np.array(own, "<u4").tobytes()) for (key, _), at, own in zip(rows, starts, ids)]


def test_files_hold_all_documents_in_order(spark, tmp_path, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 50)
    path = f"{tokenizer_dir}/{token_files.TOKENIZER_FILE}"
    rows = [(5, "five " * 30, 1), (None, "no key", 1), (2, None, None), (3, "", 2), (9, '" end " end', 3), (7, "seven\n" * 300, 1), (11, "x" * 3000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    files = token_files.write_token_files(docs, str(tmp_path), path)
    assert files.count() >= 2
    for f in files.collect():
        shard = token_files.Shard(f.file)
        assert [shard.document(k).tolist() for k in range(len(shard))] == [d.tolist() for d in shard.documents(0, len(shard))]
    check(spark, docs, files, path)
    empty = token_files.write_token_files(docs.limit(0), str(tmp_path), path)
    assert token_files.read_token_files(empty).count() == 0


def test_corpus_listing(spark, sf001, tokenizer_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    ids = whole_ids(f"{tokenizer_dir}/{token_files.TOKENIZER_FILE}", [d.text for d in docs])
    got = {r.doc_id: r for r in token_files.tokenised_corpus(spark, sf001).collect()}
    start = 0
    for doc, own in zip(docs, ids):
        assert tuple(got[doc.doc_id]) == (doc.doc_id, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)
