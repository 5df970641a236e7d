import random
import re

from courtline.llm import near_duplicates
from courtline.llm.components import components


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def plain_groups(rows):
    sets = {doc: plain_set(text) for doc, text in rows}
    group = {doc: doc for doc in sets}

    def root(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {doc: (len(sets[doc]), root(doc)) for doc in sets}


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(250, 900), (900, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 3 for i in (3, 7, *range(200, 300), 900)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_brute_force(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(2000)]
    rows = []
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.choice((6, 40, 300)))]
        for _ in range(rng.choice((1, 3, 20))):
            own = list(text)
            for _ in range(rng.randrange(0, 1 + len(own) // 40)):
                own[rng.randrange(len(own))] = rng.choice(words)
            rows.append((len(rows) * 3, rng.choice((" ", "\n ")).join(own)))
    rows += [(1, ""), (2, None), (4, "one two"), (5, "One\ttwo"), (7, "two one"), (8, " \n"), (10, "É a"), (11, "é a")]
    frame = spark.createDataFrame([(d, t, 1) for d, t in rows] + [(None, "one two", 1), (4, "one two", 1)], "doc_id long, text string, kept int")
    got = near_duplicates.groups(frame).collect()
    assert len(got) == len(rows) + 2
    expected = plain_groups(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == expected[r.doc_id] and r.kept == (r.doc_id == r.component_id)
    assert near_duplicates.groups(frame.limit(0)).count() == 0


def test_corpus_groups_equal_brute_force(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_documents(spark, sf001).collect()}
    assert got == plain_groups(rows)


def test_one_of_each_group_keeps_columns_of_any_name(spark):
    rows = [("x", 3, "one two"), ("y", 1, "one two"), ("z", None, "one two"), (None, 4, None)]
    docs = spark.createDataFrame(rows, "_dropped string, doc_id long, text string")
    left = near_duplicates.one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[1], rows[2], rows[3]], key=str)


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    rng = random.Random(5)
    for size in (1, 30, 3000):
        a = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        b = a[:size // 2] + [f"v{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 9))] + a[size // 2:]
        one, two = (near_duplicates.shingle_set(" ".join(t)) for t in (a, b))
        bits = sum(int(x).bit_count() for x in near_duplicates.sketch(one) ^ near_duplicates.sketch(two))
        assert 0 < bits <= len(set(one.tolist()) ^ set(two.tolist()))


def test_all_pairs_of_different_groups_in_a_bucket_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_PART", 7)
    alike = [f"0L AS {part}" for part in near_duplicates.SKETCH]
    buckets = spark.range(60).selectExpr("id DIV 40 AS table", "hash(id) AS order1", "0 AS order2", "id AS doc_id", "100L AS n_shingles", *alike)
    buckets = buckets.selectExpr("table", "order1", "order2", f"struct(doc_id, n_shingles, {', '.join(near_duplicates.SKETCH)}) AS own")
    grouped = spark.range(25).selectExpr("id AS node", "0L AS component")
    pairs = [tuple(r) for r in near_duplicates.candidates_across(buckets, grouped).collect()]
    expected = {(a, b) for a in range(60) for b in range(a + 1, 60) if a // 40 == b // 40 and b >= 25}
    assert len(pairs) == len(expected) and set(pairs) == expected
