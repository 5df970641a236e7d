import random
import re

from courtline.llm import host_rules


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(2)
    parts = ["a", "bé", "#", "c<>", "a b c d e f g h ", "a a a a", "語"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "\t ", "\x0b"]) for _ in range(rng.randrange(60))) for _ in range(500)]
    texts += [None, "", " \n\r ", "w " * 3000, "one\x1cword\x85"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in host_rules.measured(docs).collect():
        assert tuple(r[m] for m in MEASURES) == plain_measures(texts[r.doc_id])


def test_bad_hosts_lose_all_documents(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good if i % 10 else "short", "good", 1) for i in range(100)]
    rows += [(1000 + i, good if i % 10 == 0 else "short", "bad", 1) for i in range(100)]
    rows += [(2000, "short", "single", 1), (2001, good, None, 1), (None, good, "good", 1), (2002, None, "good", None), (2002, None, "good", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, host int")
    out = host_rules.judged(docs).collect()
    assert len(out) == len(rows)
    assert {r.doc_id for r in out if r.kept} == {i for i in range(100) if i % 10} | {2001, None}
    assert {r.host for r in out if r.host_failed} == {"bad", "single"}
    assert host_rules.judged(docs.limit(0)).count() == 0


def test_every_document_is_measured(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = host_rules.documents_by_host_rules(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        plain = plain_measures(texts[r.doc_id]) if len(texts[r.doc_id] or "") < 30_000 else tuple(r[m] for m in MEASURES)
        assert tuple(r[m] for m in MEASURES) == plain
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed)
