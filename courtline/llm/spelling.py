"""Spelling variants: words one edit apart, each led back to its most frequent form.

All words are spelt forwards and backwards into one trie, stored as a table of
edges. A frontier of states (word, place in it, node, edits so far) is joined
with the edges at its nodes, level by level, until no state is left; a state that
ends on a word after exactly one edit has found a neighbour. Two words one edit
apart agree on half of their letters before or after the edit, so a state starts
in the middle of its word, where few edges leave a node, in both spellings.

A word of L letters takes about L * L bytes in the table of edges.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.session import stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 5
MIN_COUNT = 3
MIN_RATIO = 2
FORWARDS, BACKWARDS = ">", "<"


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts: runs of Latin letters with A to Z in lower case. A null text has none."""
    words = re.compile(f"[{LETTERS}]{{{min_letters},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for value in batch.column(0):
                counts.update(words((value.as_py() or "").encode().lower().decode()))
            yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts = docs.select(F.col(text)).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def after(value: Column, letters: Column) -> Column:
    return F.substring(value, letters + 1, F.length(value))


def mark(ending: Column) -> Column:
    """Two of 64 bits that stand for the ending of a word."""
    h = F.xxhash64(ending)
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
    return bit(h).bitwiseOR(bit(F.shiftright(h, 6)))


def trie(spelt: DataFrame) -> DataFrame:
    """Edges from the middle of the words in ``spelt`` on.

    ``prefix`` leads into an edge, which ends at ``node``, where words part or one
    ends; ``is_word`` tells whether one does and ``parts`` whether longer ones follow.
    ``endings`` has the marks of all that follows the prefix in some word.
    """
    size = F.length("spelt")
    prefixes = spelt.select("spelt", F.explode(F.sequence(F.floor(size / 2).cast("int"), size)).alias("k"))
    spans = prefixes.groupBy(F.left("spelt", F.col("k")).alias("prefix")).agg(F.min("spelt").alias("low"), F.max("spelt").alias("high"),
        F.bit_or(mark(after(F.col("spelt"), F.col("k")))).alias("endings"))
    # What the first and the last word have in common, all between them have.
    lengths = F.sequence(F.length("prefix"), F.least(F.length("low"), F.length("high")))
    common = F.array_max(F.filter(lengths, lambda k: F.left("low", k) == F.left("high", k)))
    node = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.left("low", common))
    return spans.select("prefix", node.alias("node"), (F.col("low") == node).alias("is_word"), (F.col("low") != F.col("high")).alias("parts"), "endings")


def neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for all pairs of distinct words that differ by one inserted, deleted or replaced letter."""
    spelt = words.select(F.explode(F.array(F.concat(F.lit(FORWARDS), "word"), F.concat(F.lit(BACKWARDS), F.reverse("word")))).alias("spelt"))
    nodes = stored(trie(spelt), "spelling-trie")
    depth = F.length("prefix")
    edges = nodes.select(F.left("prefix", depth - 1).alias("at"), F.right("prefix", F.lit(1)).alias("letter"), after(F.col("node"), depth).alias("unread"),
                         "node", "is_word", "parts", "endings")
    rest, edits, letter, unread = F.col("rest"), F.col("edits"), F.col("letter"), F.col("unread")
    to_mark = [after(rest, F.lit(k)) for k in range(3)]

    def leads(k: int) -> Column:
        """Whether what is left of the word after ``k`` letters may follow the edge's first letter."""
        return F.col("endings").bitwiseAND(F.col("marks")[k]) == F.col("marks")[k]

    other = (edits == 0) & (F.left(rest, F.lit(1)) != letter)
    steps = [  # when a state may take an edge, what its word then has in place of the edge's other letters, and the edits after it
        ((F.left(rest, F.lit(1)) == letter) & ((edits == 0) | leads(1)), to_mark[1], edits),
        (other & (rest != "") & leads(1), to_mark[1], F.lit(1)),
        (other & leads(0), rest, F.lit(1)),
        (other & (F.substring(rest, 2, 1) == letter) & leads(2), to_mark[2], F.lit(1)),
    ]
    taken = F.array(*[F.when(can & left.startswith(unread), F.struct(after(left, F.length(unread)).alias("rest"), e.alias("edits"))) for can, left, e in steps])

    start = nodes.where("parts").select(F.col("prefix"), "node", "is_word", "parts")
    middle = F.left("spelt", 1 + F.floor((F.length("spelt") - 1) / 2).cast("int"))
    level = stored(spelt.join(start, middle == F.col("prefix")).select(
        "spelt", "node", after(F.col("spelt"), F.length("node")).alias("rest"), F.lit(0).alias("edits"), "is_word", "parts"), "spelling-level")
    found = []
    while not level.isEmpty():
        found.append(level.where(F.col("is_word") & (F.length("rest") + edits == 1)).select("spelt", F.col("node").alias("near")))
        frontier = level.where(F.col("parts") & ((edits == 0) | (rest != ""))).select("spelt", F.col("node").alias("at"), "rest", "edits", F.array(*map(mark, to_mark)).alias("marks"))
        level = stored(
            frontier.join(edges, "at").where(reduce(Column.__or__, [can for can, _, _ in steps]))
            .select("spelt", "node", "is_word", "parts", F.explode(taken).alias("step")).where(F.col("step").isNotNull())
            .select("spelt", "node", "step.rest", "step.edits", "is_word", "parts")
            .where(F.col("parts") | (F.length("rest") + edits == 1)), "spelling-level")
    pairs = reduce(DataFrame.unionAll, found) if found else level.select("spelt", F.col("node").alias("near"))
    read = lambda c: F.when(F.left("spelt", F.lit(1)) == FORWARDS, after(F.col(c), F.lit(1))).otherwise(F.reverse(after(F.col(c), F.lit(1))))
    return pairs.select(read("spelt").alias("word"), read("near").alias("near")).distinct()


def spelling_variants(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Every word of ``words`` (distinct ``word``, ``n``) with its form and its root.

    ``n_near`` counts the words one edit away. The most frequent of them (of
    equals the first in code-point order) is the word's ``form``, occurring
    ``form_n`` times, if it is at least ``min_ratio`` times as frequent; else both
    are null. ``root`` is where following forms ends, the word itself without one.
    """
    words = stored(words.select("word", "n"), "words")
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    has_form = -F.col("best.less") >= min_ratio * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.less")).alias("form_n")), "spelling-forms")
    # Each round doubles the number of forms followed; frequencies grow along them, so they end.
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        jumped = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        roots = jumped.select("word", "root")
        if jumped.where("moved").isEmpty():
            return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
