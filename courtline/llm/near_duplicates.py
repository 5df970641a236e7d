"""Groups of near-duplicate texts by MinHash.

Three minhashes form the key of a text in each of fourteen tables. Texts of at
least 75% similarity share some table with 99.95% probability, and about six on
average.

Texts with equal sets of shingles are one class and enter the tables once. In a
table, each text is first compared with the bucket's smallest key and with its
nearest neighbours in the order of two further tables, which joins most groups by
few pairs. Then every text is compared with all texts of other groups in its
buckets, so that no pair that shares a table is left out.

Most pairs are ruled out by sketches: a sketch has one bit for each part of the
hash range, which tells whether the set has an odd number of shingles there. Two
sets differ in at least as many shingles as their sketches do in bits, so no near
text is lost. The pairs left are checked on the full sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.components import components
from courtline.llm.rows import map_rows, read
from courtline.llm.shingles import mixed, shingle_set
from courtline.session import stored

TABLES = 14
HASHES_PER_TABLE = 3
NEIGHBOURS = 2
MIN_PERCENT = 75
SKETCH_BITS = 512
# Texts outside a bucket's largest group are compared in parts of about this many, each by its own task.
TEXTS_PER_PART = 4096

BANDS = [f"band{k}" for k in range(TABLES)]
SKETCH = [f"sketch{k}" for k in range(SKETCH_BITS // 64)]
_FACTORS = np.random.default_rng(7).integers(1, 2**63, TABLES * HASHES_PER_TABLE, dtype=np.uint64) | np.uint64(1)
_JOINS = _FACTORS[:HASHES_PER_TABLE]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each part of the hash range, whether an odd number of shingles is in it, as bits of 64-bit numbers."""
    parts = (shingles >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)).astype(np.int64)
    return np.packbits((np.bincount(parts, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Two digests of the whole set, one value for each table, then the sketch."""
    lowest = np.array([(shingles * factor).min() for factor in _FACTORS], np.uint64)
    bands = mixed((mixed(lowest).reshape(TABLES, HASHES_PER_TABLE) * _JOINS).sum(axis=1, dtype=np.uint64))
    digests = [shingles.sum(dtype=np.uint64), mixed(shingles).sum(dtype=np.uint64)]
    return np.concatenate([digests, bands, sketch(shingles)]).astype(np.int64)


def signatures(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``doc_id, n_shingles``, the set's digests, bands and sketch for every row; null digests for texts without words."""
    names = ["digest1", "digest2", *BANDS, *SKETCH]

    def call(doc, value):
        shingles = shingle_set(value)
        return [(doc, len(shingles), *(signature(shingles).tolist() if len(shingles) else [None] * len(names)))]

    return map_rows(docs.select(key, text), lambda: call, f"doc_id long, n_shingles long, {', '.join(f'{name} long' for name in names)}")


def shared_buckets(classes: DataFrame) -> DataFrame:
    """``table, order1, order2, own`` for every text under each key that another text has as well.

    ``table`` is the key and ``own`` the text's number, size and sketch; the orders place near texts side by side.
    """
    tables = [F.struct(F.xxhash64(F.lit(k), band).alias("table"), F.hash(BANDS[(k + 1) % TABLES]).alias("order1"),
                       F.hash(BANDS[(k + 2) % TABLES]).alias("order2")) for k, band in enumerate(BANDS)]
    entries = classes.select("doc_id", F.explode(F.array(*tables)).alias("t")).select("doc_id", "t.*")
    bucket = Window.partitionBy("table")
    met = entries.withColumns({"least": F.min("doc_id").over(bucket), "most": F.max("doc_id").over(bucket)}).where("least <> most")
    met = stored(met.drop("least", "most"), "shared-buckets")
    return met.join(classes.select("doc_id", F.struct("doc_id", "n_shingles", *SKETCH).alias("own")), "doc_id").drop("doc_id")


def _may_be_near() -> str:
    """Whether the sizes and sketches of ``own`` and ``other`` allow a link."""
    differing = " + ".join(f"bit_count(own.{part} ^ other.{part})" for part in SKETCH)
    return (f"100 * least(own.n_shingles, other.n_shingles) >= {MIN_PERCENT} * greatest(own.n_shingles, other.n_shingles)"
            f" AND {100 + MIN_PERCENT} * ({differing}) <= {100 - MIN_PERCENT} * (own.n_shingles + other.n_shingles)")


def _distinct_pairs(met: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of the texts ``own`` and ``other``."""
    return met.select(F.least("own.doc_id", "other.doc_id").alias("a"), F.greatest("own.doc_id", "other.doc_id").alias("b")).distinct()


def candidates(buckets: DataFrame) -> DataFrame:
    """Pairs of each text with the smallest key and the nearest neighbours in its buckets."""
    in_order = Window.partitionBy("table").orderBy("order1", "order2", "own.doc_id")
    partners = [F.min("own").over(Window.partitionBy("table")), *(F.lag("own", k).over(in_order) for k in range(1, NEIGHBOURS + 1))]
    met = buckets.select("own", *(p.alias(f"p{k}") for k, p in enumerate(partners)))
    met = met.select("own", F.explode(F.array(*(f"p{k}" for k in range(len(partners))))).alias("other"))
    return _distinct_pairs(met.where("other.doc_id <> own.doc_id").where(_may_be_near()))


def candidates_across(buckets: DataFrame, grouped: DataFrame) -> DataFrame:
    """All pairs of texts of different groups that share a bucket.

    One text of each such pair is outside the bucket's largest group. These texts are
    dealt over parts, and every text of the bucket meets each part.
    """
    entries = (buckets.join(grouped, F.col("own.doc_id") == F.col("node"), "left")
               .select("table", "own", F.coalesce("component", "own.doc_id").alias("group")))
    sizes = entries.groupBy("table", "group").agg(F.count("*").alias("n"))
    largest = (sizes.groupBy("table").agg(F.max(F.struct("n", "group")).alias("largest"), F.sum("n").alias("n")).where("n > largest.n")
               .select("table", F.col("largest.group").alias("main"), F.ceil((F.col("n") - F.col("largest.n")) / TEXTS_PER_PART).alias("parts")))
    entries = stored(entries.join(largest, "table"), "buckets-of-several-groups")
    every = entries.select("table", "own", "group", "main", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    outside = entries.where("group <> main").select(
        "table", F.col("own").alias("other"), F.col("group").alias("other_group"), F.pmod(F.xxhash64("own.doc_id"), "parts").alias("part"))
    met = every.join(outside, ["table", "part"]).where("group <> other_group AND (group = main OR own.doc_id < other.doc_id)")
    return _distinct_pairs(met.where(_may_be_near()))


def confirmed(pairs: DataFrame, docs: DataFrame, text: str, key: str) -> DataFrame:
    """Those pairs whose full sets have the required similarity."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("_wanted")).distinct()
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(wanted, F.col("_key") == F.col("_wanted"), "left_semi")
    sets = map_rows(texts, lambda: lambda doc, value: [(doc, shingle_set(value).view(np.int64))], "node long, shingles array<bigint>")
    sets = sets.dropDuplicates(["node"])
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(second, "b").join(first, "a").withColumn("common", common)
            .where(100 * F.col("common") >= MIN_PERCENT * (F.size("of_a") + F.size("of_b") - F.col("common"))).select("a", "b"))


def groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row: its group's smallest key, and whether it is that one.

    Texts without words are linked with nothing. Rows without a key are kept
    and have no group; repeated rows share one verdict. Only the key and the
    text are read.
    """
    marks = stored(signatures(docs, text, key), "signatures")
    digests = ["digest1", "digest2", "n_shingles"]
    classes = stored(marks.where("digest1 IS NOT NULL AND doc_id IS NOT NULL").groupBy(*digests).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *(F.min(b).alias(b) for b in (*BANDS, *SKETCH))), "text-classes")
    buckets = stored(shared_buckets(classes), "texts-in-shared-buckets")
    pairs = stored(candidates(buckets), "candidate-pairs")
    grouped = components(confirmed(pairs, docs, text, key))
    across = stored(candidates_across(buckets, grouped).join(pairs, ["a", "b"], "left_anti"), "pairs-across-groups")
    known = grouped.where("node <> component").select(F.col("component").alias("a"), F.col("node").alias("b"))
    grouped = components(known.unionAll(confirmed(across, docs, text, key)))
    heads = (classes.join(grouped, classes["doc_id"] == grouped["node"], "left").where("copies > 1 OR node IS NOT NULL")
             .select(*digests, F.coalesce("component", "doc_id").alias("component_id")))
    return (marks.select("doc_id", *digests).join(stored(heads, "group-heads"), digests, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def one_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows without near-duplicates of a document with a smaller key, with all their columns."""
    dropped = stored(groups(docs, text, key).where("NOT kept").select(F.col("doc_id").alias(key)), "dropped-copies")
    return docs.join(dropped, key, "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one document of each group to keep."""
    return groups(read(spark, tables_dir, "documents"))
