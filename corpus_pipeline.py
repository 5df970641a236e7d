"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, tokenise.

    spark-submit corpus_pipeline.py TABLES_FOLDER

Each stage takes the rows that the one before kept and is written to the shared
run folder, so that a failed run loses one stage at most.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import byte_bpe, decontaminate, line_dedup, near_duplicates, quality_votes
from courtline.llm.rows import read
from courtline.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    voters = quality_votes.fit(docs, read(spark, sf_dir, "labels").where(~quality_votes.held_out()))
    return quality_votes.good_documents(docs, voters)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that an earlier document has; ``n_chars`` follows the text."""
    return line_dedup.documents_with_own_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.clean_documents(docs, read(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, the token ids, their number and the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.decode("bytes", "UTF-8").alias("text"))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", own_lines),
    ("MinHash near-dedup", one_per_group),
    ("benchmark decontamination", without_test_items),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).show()
