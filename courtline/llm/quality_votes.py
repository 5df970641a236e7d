"""Score text quality by the votes of similar labelled documents.

Every text becomes a latent-semantic vector: counts of its character trigrams
(contents), of trigrams of character classes (how it is set: capitals, signs,
tables) and of immediately repeated words, weighted and projected on the main
directions of a labelled sample. The sample's vectors are broadcast; each batch
of documents is multiplied with all of them, and the nearest ones vote with
their cosine similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.rows import keep_rows, map_rows, read, type_of

TERM_BITS = 11
TERMS = 1 << TERM_BITS
# Labelled documents per label that the voters are drawn from; bounds the model whatever the size of the corpus.
VOTERS_PER_LABEL = 2000
DIMENSIONS = 64
NEIGHBOURS = 15
BLOCK_DOCUMENTS = 256
SHAPE_WEIGHT = 2.0
REPEAT_WEIGHT = 4.0
HOLD_OUT_FOLDS = 3
HELD_OUT_FOLD = 1

# One class for each byte: blanks, digits, small and capital letters, other alphabets' bytes, and signs by their value.
_CLASSES = np.array([0 if chr(b).isspace() else 1 if 48 <= b < 58 else 2 if 97 <= b < 123 else 3 if 65 <= b < 91
                     else 2 if b >= 128 else 4 + b % 12 for b in range(256)], np.uint32)


def _trigrams(codes: np.ndarray, bits: int) -> np.ndarray:
    """Counts of hashed runs of three codes, damped and scaled to unit length."""
    joined = (codes[:-2] << np.uint32(2 * bits)) + (codes[1:-1] << np.uint32(bits)) + codes[2:]
    slots = (joined * np.uint32(2654435761)) >> np.uint32(32 - TERM_BITS)
    counts = np.log1p(np.bincount(slots, minlength=TERMS))
    return counts / max(np.linalg.norm(counts), 1e-9)


def terms(text: str) -> np.ndarray:
    """Term weights of a whole text; all zero without words."""
    words = text.split()
    if not words:
        return np.zeros(2 * TERMS + 1, np.float32)
    codes = np.frombuffer(f"  {text} ".encode(), np.uint8)
    repeats = sum(map(eq, words, words[1:])) / len(words)
    return np.concatenate([_trigrams(codes.astype(np.uint32), 8), SHAPE_WEIGHT * _trigrams(_CLASSES[codes], 4),
                           [REPEAT_WEIGHT * repeats]]).astype(np.float32)


@dataclass
class Voters:
    """Projection of term weights to latent vectors, and the labelled sample in that space."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        latent = (rows * self.weights) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Share of label 1 in the votes for each row, 0 for texts without words."""
        if not len(self.labels):
            return np.where(rows.any(axis=1), 0.5, 0.0)
        likeness = self.project(rows) @ self.vectors.T
        k = min(NEIGHBOURS, likeness.shape[1])
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(likeness, nearest, axis=1), 1e-6)
        share = (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
        return np.where(rows.any(axis=1), share, 0.0)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, text: str, key: str) -> DataFrame:
    """The first labelled documents of each label in the order of a hash of their key."""
    marked = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).where("_label IN (0, 1)").distinct()
    order = Window.partitionBy("_label").orderBy(F.xxhash64("_key"), "_key")
    chosen = marked.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= VOTERS_PER_LABEL)
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key").select("_text", "_label")


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id") -> Voters:
    """Learn from at most ``VOTERS_PER_LABEL`` documents of each label; rows with other or no labels are left out."""
    sample = map_rows(labelled_sample(docs, labels, label, text, key),
                      lambda: lambda value, mark: [(terms(value or "").astype(np.float16).tobytes(), mark)], "terms binary, label int")
    rows = sorted((r.terms, r.label) for r in sample.collect())
    matrix = np.array([np.frombuffer(t, np.float16) for t, _ in rows], np.float32).reshape(len(rows), 2 * TERMS + 1)
    marks = np.array([mark for _, mark in rows], np.float32)
    weights = np.log((1 + len(rows)) / (1 + (matrix > 0).sum(axis=0))) + 1
    # Randomised range finder, then an exact decomposition in the small space.
    weighted = matrix * weights
    size = min(DIMENSIONS, max(1, len(rows)))
    basis = np.random.default_rng(0).standard_normal((matrix.shape[1], size + 16)).astype(np.float32)
    for _ in range(3):
        basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
    directions = basis @ np.linalg.svd(weighted @ basis, full_matrices=False)[2].T[:, :size]
    voters = Voters(weights.astype(np.float32), directions.astype(np.float32), np.zeros((0, size), np.float32), marks)
    voters.vectors = voters.project(matrix)
    return voters


def score(docs: DataFrame, voters: Voters, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is better) for every row; only the text is looked at.

    Null and blank texts score 0. Repeated rows are all scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                block = batch.slice(start, BLOCK_DOCUMENTS)
                rows = np.stack([terms(t.as_py() or "") for t in block.column(1)])
                yield pa.record_batch([block.column(0), pa.array(shared.value.scores(rows), pa.float64())], names=[key, "score"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {type_of(docs, key)}, score double")


def good_documents(docs: DataFrame, voters: Voters, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows whose text scores at least ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    return keep_rows(docs, text, lambda: lambda texts: shared.value.scores(np.stack([terms(t or "") for t in texts])) >= least)


def held_out(key: str = "doc_id"):
    """Whether a document's label is kept for evaluation: a third of them, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % HOLD_OUT_FOLDS == HELD_OUT_FOLD


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from two thirds of the labels."""
    docs = read(spark, tables_dir, "documents")
    voters = fit(docs, read(spark, tables_dir, "labels").where(~held_out()))
    return score(docs, voters).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
