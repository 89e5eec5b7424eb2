"""The end of every chain of links, where each node links to at most one other.

Links are followed by pointer doubling: after each round every node knows the node twice as many links
away, so a chain of a million links takes twenty rounds. Nodes that link in a circle never reach an end;
they are found once doubling no longer settles any node, and the circle's smallest node is made its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize


def _double(state: DataFrame) -> DataFrame:
    """Lets each node jump to where the node it has reached so far points to."""
    ahead = state.select(F.col("node").alias("_node"), F.col("at").alias("_at"), F.col("links").alias("_links"), F.col("lowest").alias("_lowest"))
    return materialize(state.join(ahead, F.col("at") == F.col("_node"), "left").select(
        "node", F.coalesce("_at", "at").alias("at"), (F.col("links") + F.coalesce("_links", F.lit(0))).alias("links"),
        F.least("lowest", "_lowest").alias("lowest"), F.col("_node").isNotNull().alias("open")))


def chain_roots(links: DataFrame) -> DataFrame:
    """``node, root, links`` for every node of ``links`` (``node, parent``; each node once, no NULLs).

    ``root`` is the last node of the chain that starts at ``node`` and ``links`` its length. If the chain
    runs into a circle, the root is the circle's smallest node, which gets no row of its own.
    """
    start = links.select("node", F.col("parent").alias("at"), F.lit(1).cast("bigint").alias("links"), F.col("node").alias("lowest"))
    state, jump, before = _double(start), 2, None
    while True:
        unsettled = state.where("open").count()
        # Once as many links were followed as there are unsettled nodes, each of them has reached its circle.
        if not unsettled or (unsettled == before and jump > unsettled):
            break
        state, jump, before = _double(state), 2 * jump, unsettled
    done = state.where("not open").select("node", F.col("at").alias("root"), "links")
    if not unsettled:
        return done
    circling = state.where("open")
    ends = materialize(circling.join(circling.select(F.col("node").alias("_n"), F.col("lowest").alias("end")), F.col("at") == F.col("_n"))
                       .select("end").distinct())
    opened = links.join(circling.select("node"), "node", "left_semi").join(ends, F.col("node") == F.col("end"), "left_anti")
    return done.unionByName(chain_roots(opened))
