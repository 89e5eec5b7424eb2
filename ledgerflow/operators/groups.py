"""Groups of nodes that links join, directly or through any number of others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.roots import chain_roots
from ledgerflow.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``) but the smallest of its group, which is its ``root``.

    In each round every node that has a smaller neighbour follows its smallest one, and that one's in turn, up
    to a node without any. The links that are left between such nodes make up the next round. Loops, repeated
    links and links with a NULL end change nothing.
    """
    def tidy(rows: DataFrame) -> DataFrame:
        return materialize(rows.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                           .where("low < high").distinct())

    left = tidy(links.dropna(subset=["a", "b"]))
    found = left.select(F.col("high").alias("node"), F.col("low").alias("root")).limit(0)
    while not left.isEmpty():
        roots = materialize(chain_roots(left.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("parent"))).select("node", "root"))
        end = lambda name: roots.select(F.col("node").alias(f"_{name}"), F.col("root").alias(f"_to_{name}"))
        found = materialize(found.join(end("root"), F.col("root") == F.col("_root"), "left")
                            .select("node", F.coalesce("_to_root", "root").alias("root")).unionByName(roots))
        left = tidy(left.join(end("low"), F.col("low") == F.col("_low"), "left").join(end("high"), F.col("high") == F.col("_high"), "left")
                    .select(F.coalesce("_to_low", "low").alias("a"), F.coalesce("_to_high", "high").alias("b")))
    return found
