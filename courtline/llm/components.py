"""Connected components of a large graph, each labelled with its smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``a, b``.

    Every node takes the smallest label around it, then the label of its label,
    which doubles the distance a label travels each round. Labels are written
    between rounds, so lost executors cost no earlier round. A node with very
    many links is reduced in each task before the shuffle.
    """
    both = stored(links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("x")).select("x.*"), "links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").select("node", "component")
        lowest = near.unionAll(labels).groupBy("node").agg(F.min("component").alias("component"))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = lowest.join(further, "component").select("node", F.least("component", "further").alias("component"))
        old = labels.withColumnRenamed("component", "old")
        compared = stored(jumped.join(old, "node"), "labels")
        labels = compared.select("node", "component")
        if compared.where("component < old").isEmpty():
            return labels
