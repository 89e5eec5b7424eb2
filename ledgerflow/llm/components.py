"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and the smallest node each of them reaches through the given edges, roots left out."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    label = np.arange(len(nodes))
    left, right = ends[:len(a)], ends[len(a):]
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    rest = label != np.arange(len(nodes))
    return nodes[rest], nodes[label[rest]]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``node, root``: two bigint ends of each edge), where
    ``root`` is the smallest node reachable; roots themselves have no row.

    Fewest edges travel if each task gives a forest (``spanning_forest``) of its own. Stars are formed in turn around larger
    and smaller neighbours until nothing changes, which takes a number of steps logarithmic in the
    number of nodes; every step is a few grouped minima and joins, and is checkpointed. Loops and
    repeated edges change nothing; edges with a NULL end are ignored.
    """
    stars = materialize(edges.select("node", "root").dropna())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 31))).first()
        if state == seen or not state[0]:
            return stars
        seen = state
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.join(low, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = materialize(small.union(low).distinct())
