"""Quality rules for texts, judged per host as well as per document.

Each document is measured and checked against simple rules. A host whose
documents mostly fail is dropped as a whole, also where a single page happens
to pass. Small hosts have noisy failure rates, so rates are shrunk towards a
beta prior fitted to all hosts. Everything is a built-in column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.rows import read
from courtline.session import stored

BLANKS = " \t\n\x0b\x0c\r"
SIGNS = "#*$%&|<>"
WINDOW_WORDS = 8  # a power of two

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SIGN_PERCENT = 10
MAX_REPEATED_LINE_PERCENT = 30
MAX_HOST_FAILURE_RATE = 0.5


def _chars_without(text: Column, chars: str) -> Column:
    return F.char_length(F.translate(text, chars, ""))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words`` in place of the text.

    Words are separated by ASCII white space. A repeated window is found by the
    64-bit hashes of all runs of eight words. Only where two of a text's hashes
    are equal, they are sorted with their positions to mark the words covered.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.trim(whole, F.lit(BLANKS))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    basic = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")),
        "word_chars": _chars_without(whole, BLANKS).cast("long"),
        "n_symbols": (F.char_length(whole) - _chars_without(whole, SIGNS)).cast("long"),
        "_lines": lines,
    }).drop(text)
    hashed = basic.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
    }).drop("_words", "_lines")
    # Hashes of two, four and then eight words, each from two of the step before; the last ones have no partner.
    windows = hashed
    for words in (2**k for k in range(WINDOW_WORDS.bit_length() - 1)):
        partner = F.slice("_hashes", F.lit(words + 1), F.size("_hashes"))
        windows = windows.withColumn("_hashes", F.when(F.size("_hashes") > words, F.slice(
            F.zip_with("_hashes", partner, lambda a, b: F.xxhash64(a, b)), F.lit(1), F.size("_hashes") - words))
            .otherwise(F.array().cast("array<bigint>")))
    windows = windows.withColumnRenamed("_hashes", "_windows")
    ordered = windows.withColumn("_ordered", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    # Windows equal to a neighbour in this order, by their position in the text again.
    repeated = ordered.withColumn("_repeated", F.sort_array(F.expr(
        "transform(filter(_ordered, (w, k) -> (k > 0 AND w.h = _ordered[greatest(k - 1, 0)].h) "
        "OR (k < size(_ordered) - 1 AND w.h = _ordered[least(k + 1, size(_ordered) - 1)].h)), w -> w.i)"))).drop("_ordered")
    covered = F.expr(
        f"aggregate(_repeated, struct(-{WINDOW_WORDS} AS last, 0L AS words), "
        f"(a, i) -> struct(i AS last, a.words + least({WINDOW_WORDS}, i - a.last) AS words), a -> a.words)")
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_repeated")


def host_verdicts(marked: DataFrame) -> DataFrame:
    """``host``, its documents, failures, shrunk failure rate and ``host_failed``.

    ``marked`` has ``host`` and ``failed``. The prior's mean and strength come
    from the mean and variance of all hosts' rates (method of moments); with
    equal rates everywhere it weighs as much as an average host. Documents
    without a host are judged on their own only.
    """
    hosts = stored(marked.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")), "host-failures")
    prior = hosts.select(
        (F.sum("failures") / F.sum("documents")).alias("mean"), F.var_pop(F.col("failures") / F.col("documents")).alias("variance"),
        F.avg("documents").alias("size")).first()
    mean, strength = prior["mean"] or 0.0, prior["size"] or 1.0
    if prior["variance"]:
        strength = min(strength, max(1.0, mean * (1 - mean) / prior["variance"] - 1))
    rate = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.withColumn("failure_rate", rate).withColumn("host_failed", rate > MAX_HOST_FAILURE_RATE)


def judged(docs: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id") -> DataFrame:
    """Measures, ``base_failed``, ``kept`` and the failed rules of every row.

    A row is kept if it passes the base rules (enough words, few of them in
    repeated passages) and its host does not fail. Hosts are judged by all
    rules, those on signs and repeated lines included. A null text has no words
    and fails; repeated rows count each.
    """
    rules = {
        "few_words": F.col("n_words") < MIN_WORDS,
        "repeated_words": 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"),
        "many_signs": 100 * F.col("n_symbols") > MAX_SIGN_PERCENT * F.col("word_chars"),
        "repeated_lines": 100 * F.col("n_dup_lines") > MAX_REPEATED_LINE_PERCENT * F.col("n_lines"),
    }
    marked = measured(docs.select(F.col(key), F.col(host).alias("host"), F.col(text).alias("_text")), "_text").withColumns(rules)
    marked = stored(marked.withColumn("base_failed", F.col("few_words") | F.col("repeated_words"))
                    .withColumn("failed", F.col("base_failed") | F.col("many_signs") | F.col("repeated_lines")), "document-measures")
    verdicts = stored(host_verdicts(marked).where("host_failed").select("host", "host_failed"), "failed-hosts")
    return (marked.join(verdicts, "host", "left")
            .withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed")))


def documents_by_host_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether it stays in the training set."""
    return judged(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failed")
