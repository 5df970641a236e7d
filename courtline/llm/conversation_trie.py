"""Prefix trie of conversations: which openings they share, and what sharing them saves.

The trie is stored as a table of compacted edges. An edge holds the turns
between two nodes at which conversations part or end, each as a digest of the
whole conversation up to that turn. Edges are found by their handle, the digest
at the depth within the edge that is divisible by the highest power of two. A
batch of conversations finds the places where it leaves the trie by binary
search over such depths (one join for each halving, as in a z-fast trie), then
cuts the edges there and adds only the turns that are new.

A conversation is held as one row, with 24 bytes for each turn. Copies of a
conversation are inserted once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.rows import map_rows
from courtline.session import stored

BATCHES = 2
IDS_PER_PIECE_BITS = 16
ROOT = b""
PATH = "array<struct<node:binary,words:bigint>>"

_word = re.compile(r"[^ \t-\r]+")


def paths(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """``conv_id``, ``end`` and ``path``: for every turn the digest of the conversation so far and its number of words.

    ``turns`` is an array of ``role`` and ``text``; nulls in them count as empty.
    A conversation without turns ends at the root. Rows without a key are left out.
    """
    def make():
        def path(conv, said):
            node, words, found = ROOT, 0, []
            for turn in said or []:
                role, text = ((turn or {}).get(k) or "" for k in ("role", "text"))
                role_bytes = role.encode()
                node = hashlib.blake2b(node + len(role_bytes).to_bytes(8, "little") + role_bytes + text.encode(), digest_size=16).digest()
                words += sum(1 for _ in _word.finditer(text))
                found.append({"node": node, "words": words})
            return [(conv, node, found)]
        return path

    rows = conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.col(turns))
    return map_rows(rows, make, f"conv_id bigint, end binary, path {PATH}")


def fattest(low: Column, high: Column) -> Column:
    """The number in (low, high] that is divisible by the highest power of two; ``high`` if there is none."""
    bits = F.length(F.bin(low.bitwiseXOR(high).cast("long"))) - 1
    return F.call_function("shiftleft", F.lit(-1), bits).bitwiseAND(high)


def cut(chains: DataFrame) -> DataFrame:
    """Edges of ``chains``, rows of turns that follow ``parent``, cut after each of the depths in ``cuts``."""
    c = chains.withColumn("piece", F.explode(F.transform("cuts", lambda d, k: F.struct(
        F.when(k == 0, F.col("top")).otherwise(F.get("cuts", k - 1)).alias("top"), d.alias("depth")))))
    top, depth = F.col("piece.top"), F.col("piece.depth")
    last = F.get("label", top - F.col("top") - 1)
    return c.select(
        F.get("label", depth - F.col("top") - 1).node.alias("node"), depth.alias("depth"),
        F.coalesce(last.node, "parent").alias("parent"), top.alias("top"), F.coalesce(last.words, "before").alias("before"),
        F.slice("label", top - F.col("top") + 1, depth - top).alias("label"),
        F.get("label", top - F.col("top")).node.alias("branch"),
        F.get("label", fattest(top, depth) - F.col("top") - 1).node.alias("handle"))


def exits(edges: DataFrame, sequences: DataFrame, longest: int) -> DataFrame:
    """Add to each sequence ``known``, how many of its turns the trie has, and the edge on which it leaves, if it does so within one."""
    low, high = F.col("low"), F.col("high")
    found = sequences.withColumns({"low": F.lit(0), "high": F.size("path")})
    handles = edges.select(F.col("handle"), F.col("top").alias("edge_top"), F.col("depth").alias("edge_depth"), F.col("node").alias("edge_node"))
    for _ in range(longest.bit_length()):
        tried = found.withColumn("at", fattest(low, high)).withColumn(
            "probe", F.when(low < high, F.get("path", F.col("at") - 1).node).otherwise(F.col("end")))
        hit = (low < high) & F.col("edge_depth").isNotNull()
        whole = hit & F.coalesce(F.get("path", F.col("edge_depth") - 1).node == F.col("edge_node"), F.lit(False))
        found = tried.join(handles, F.col("probe") == F.col("handle"), "left").select(
            "end", "path",
            F.when(whole, F.col("edge_depth")).when(hit, F.col("edge_top")).otherwise(low).alias("low"),
            F.when(whole, high).when(hit, F.col("edge_top")).when(low < high, F.col("at") - 1).otherwise(high).alias("high"))
    branches = edges.select("branch", F.col("top").alias("edge_top"), F.col("label").node.alias("edge_nodes"))
    ahead = F.slice("path", low + 1, F.size("edge_nodes")).node
    same = F.size(F.filter(F.zip_with(ahead, "edge_nodes", lambda a, b: a == b), lambda x: x))
    return (found.withColumn("probe", F.coalesce(F.get("path", low).node, "end"))
            .join(branches, (F.col("probe") == F.col("branch")) & (low == F.col("edge_top")), "left")
            .select("end", "path", "branch", (low + F.when(F.col("branch").isNull(), 0).otherwise(same)).alias("known")))


def new_edges(left: DataFrame) -> DataFrame:
    """Edges for the turns after ``known``, shared by the sequences that have them in common."""
    at = F.col("depth")
    here = F.get("path", at - 1)
    turns = left.where(F.size("path") > F.col("known")).withColumn("depth", F.explode(F.sequence(F.col("known") + 1, F.size("path")))).select(
        here.node.alias("node"), at, F.coalesce(F.get("path", at - 2).node, F.lit(ROOT)).alias("parent"),
        F.coalesce(F.get("path", at - 2).words, F.lit(0)).alias("before"), here.words.alias("words"),
        F.col("end").alias("owner"), F.get("path", at).node.alias("next"))
    nodes = turns.groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("depth", "parent", "before", "words")], F.min("owner").alias("owner"),
        ((F.count("next") < F.count("*")) | (F.min("next") != F.max("next"))).alias("parts"))
    # The nodes of one owner follow each other down to its end, so every edge lies within one owner's nodes.
    chains = nodes.groupBy("owner").agg(F.sort_array(F.collect_list(F.struct("depth", "node", "parent", "before", "words", "parts"))).alias("n"))
    first = F.get("n", F.lit(0))
    return cut(chains.select(
        first.parent.alias("parent"), (first.depth - 1).alias("top"), first.before.alias("before"),
        F.transform("n", lambda x: F.struct(x.node.alias("node"), x.words.alias("words"))).alias("label"),
        F.transform(F.filter("n", lambda x: x.parts), lambda x: x.depth).alias("cuts")))


def insert(edges: DataFrame | None, sequences: DataFrame) -> DataFrame:
    """The edges of a trie after a batch of distinct sequences (``end``, ``path``); without ``edges``, those of a new trie."""
    longest = sequences.agg(F.max(F.size("path"))).first()[0] or 0
    if edges is None:
        return stored(new_edges(sequences.withColumn("known", F.lit(0))), "trie")
    left = stored(exits(edges, sequences, longest), "trie-exits")
    cuts = left.where(F.col("branch").isNotNull()).groupBy("branch").agg(F.collect_set("known").alias("at"))
    old = edges.join(cuts, "branch", "left").withColumn(
        "cuts", F.sort_array(F.array_union(F.coalesce("at", F.array().cast("array<int>")), F.array("depth"))))
    return stored(cut(old).unionByName(new_edges(left)), "trie")


def build(found: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Edges of the trie of all ``paths``, inserted in batches."""
    sequences = stored(found.groupBy("end").agg(F.first("path").alias("path")), "sequences")
    edges = None
    for k in range(batches):
        edges = insert(edges, sequences.where(F.pmod(F.xxhash64("end"), F.lit(batches)) == k))
    return edges


def digests_of_ends(found: DataFrame) -> DataFrame:
    """For every ``end`` the SHA-256 of its conversations' ids, ascending and joined by commas.

    Ids are joined in pieces of bounded size by many tasks; the task of an end reads its pieces in order, one at a time.
    """
    pieces = found.groupBy("end", F.shiftright("conv_id", IDS_PER_PIECE_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, digest = None, None
        for batch in batches:
            done = []
            for this, ids in zip(batch.column(0), batch.column(1)):
                this, ids = this.as_py(), ids.as_py().encode()
                if digest is not None and this == end:
                    digest.update(b"," + ids)
                    continue
                if digest is not None:
                    done.append((end, digest.hexdigest()))
                end, digest = this, hashlib.sha256(ids)
            yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["end", "ends_sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([end], pa.binary()), pa.array([digest.hexdigest()])], ["end", "ends_sha256"])

    in_order = pieces.repartition("end").sortWithinPartitions("end", "piece").select("end", "ids")
    return in_order.mapInArrow(run, "end binary, ends_sha256 string")


def subtree_totals(edges: DataFrame, found: DataFrame) -> DataFrame:
    """Per node of the compacted trie: its conversations, the smallest of them, leaves and words, summed over all below it.

    Every node adds its sums to its ancestor 1, 2, 4, ... nodes above, so the
    number of rounds is the logarithm of the trie's height in nodes.
    """
    root = edges.sparkSession.createDataFrame([(ROOT, None, 0, 0)], "node binary, up binary, words long, own long")
    last = F.element_at("label", -1).words
    nodes = edges.select("node", F.col("parent").alias("up"), last.alias("words"), (last - F.col("before")).alias("own")).unionAll(root)
    ends = found.groupBy("end").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    children = edges.groupBy("parent").agg(F.count("*").alias("n_children"))
    sums = {"n": "sum", "conv_id": "min", "n_leaves": "sum", "said": "sum", "distinct": "sum"}
    totals = stored(
        nodes.join(ends, F.col("node") == F.col("end"), "left").join(children.withColumnRenamed("parent", "node"), "node", "left").select(
            "node", "up", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("n", F.lit(0)).alias("n"), "conv_id",
            F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
            (F.coalesce("n", F.lit(0)) * F.col("words")).alias("said"), F.col("own").alias("distinct")), "trie-totals")
    while not totals.where(F.col("up").isNotNull()).isEmpty():
        below = totals.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("node")).agg(
            *[getattr(F, f)(c).alias(f"{c}_below") for c, f in sums.items()])
        above = totals.select(F.col("node").alias("via"), F.col("up").alias("further"))
        at_top = F.coalesce(F.col("up") == F.lit(ROOT), F.lit(True))
        totals = stored(
            totals.join(below, "node", "left")
            .withColumn("via", F.when(at_top, F.col("node")).otherwise(F.col("up"))).join(above, "via")
            .select("node", F.when(~at_top, F.col("further")).alias("up"), "n_children", *[
                (F.least(c, f"{c}_below") if f == "min" else F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c)
                for c, f in sums.items()]), "trie-totals")
    return totals.drop("up")


def shared_openings(conversations: DataFrame, batches: int = BATCHES) -> DataFrame:
    """One row for every distinct opening of the conversations (``conv_id``, ``turns``), the empty one included.

    ``conv_id`` and ``parent_conv_id`` are the smallest conversations with the
    opening and with the one a turn shorter. ``saved_tokens`` counts the words
    that need not be read again if every opening from here on is read once.
    ``ends_sha256`` is the digest of the ids of the conversations that end here.
    Without conversations there are no openings.
    """
    found = stored(paths(conversations), "conversation-paths")
    edges = build(found, batches)
    totals = subtree_totals(edges, found)
    parents = totals.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    openings = (edges.drop("depth").join(totals, "node").join(parents, "parent")
                .select("*", F.posexplode("label").alias("k", "turn"))
                .withColumn("earlier", F.coalesce(F.get("label", F.col("k") - 1).words, "before"))
                .withColumn("last", F.col("k") == F.size("label") - 1)
                .select(F.col("turn.node").alias("node"), "conv_id", (F.col("top") + F.col("k") + 1).cast("long").alias("depth"),
                        F.when(F.col("k") == 0, F.col("above")).otherwise(F.col("conv_id")).alias("parent_conv_id"), F.col("n").alias("n_convs"),
                        F.when(F.col("last"), F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
                        (F.col("said") - F.col("n") * F.col("earlier") - F.col("distinct") + F.col("earlier") - F.col("before")).alias("saved_tokens")))
    root = totals.where((F.col("node") == F.lit(ROOT)) & (F.col("n") > 0)).select(
        "node", "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        "n_children", "n_leaves", (F.col("said") - F.col("distinct")).alias("saved_tokens"))
    nobody = hashlib.sha256().hexdigest()
    return (openings.unionAll(root).join(digests_of_ends(found).withColumnRenamed("end", "node"), "node", "left")
            .drop("node").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nobody))))
