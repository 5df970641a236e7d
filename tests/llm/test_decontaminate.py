import random

from courtline.llm import decontaminate


def slow_best(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (p != t)))
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(4)
    for _ in range(400):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(low, 90))) for low in (1, 0))
        assert decontaminate.best_distance(pattern, text) == slow_best(pattern, text)


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at:at + 1] = rng.choice(([], ["z"], [chars[at], "q"]))
    return "".join(chars)


def test_finds_items_within_the_edit_budget(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(k, prose(30)) for k in range(8)] + [(8, "too short"), (9, None), (0, None)]
    docs, expected = [], set()
    for k, text in items[:8]:
        budget = int(len(text) * decontaminate.EDIT_SHARE)
        docs.append((k, f"{prose(50)} {edited(rng, text, budget).upper()}\n{prose(50)}"))
        docs.append((100 + k, prose(50) + text[: len(text) // 2] + prose(50)))
        expected.add((k, k))
    docs += [(200, None), (201, ""), (None, f"x {items[1][1]}"), (None, f"x {items[1][1]}"), (202, prose(50_000))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS edits")
    tests = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS doc_id")
    found = decontaminate.leaked_items(frame, tests).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(None, 1)}
    assert len(found) == len(expected) + 2
    assert decontaminate.leaked_items(frame, tests.limit(0)).count() == 0
    assert decontaminate.leaked_items(frame.limit(0), tests).count() == 0


def test_every_verbatim_item_is_found(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    verbatim = {(d.doc_id, i.item_id) for d in docs for i in items
                if decontaminate.normalised(i.text) in decontaminate.normalised(d.text)}
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaked_benchmark_items(spark, sf001).where("edits = 0").collect()}
    assert verbatim and found == verbatim
