"""A signed-off list of documents as Merkle trees, with proofs that a copy of a document is unchanged.

Every document's digest is a leaf of the tree of its group; up to eight neighbouring nodes hash to their
parent, and the groups' roots form one more tree above them. Nodes form an append log in postorder: a
parent follows right after its last child. The log is written by many builders, each of which takes an
aligned range of leaves and writes its nodes as they complete. A node's place in the log follows from the
sizes of the complete subtrees before it, so builders need no coordination, and the siblings that prove a
document are addressed by their places instead of being searched for.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shards import number_rows
from ledgerflow.session import materialize

WIDTH_BITS = 3
WIDTH = 1 << WIDTH_BITS
BUILDER_LEVELS = 4
LOG = "tree string, total bigint, level int, index bigint, position bigint, hash string"
STEP = "struct<before: string, after: string>"
RUNS = f"tree string, run bigint, members array<string>, above array<{STEP}>"


def nodes_at(level: int, leaves: int) -> int:
    """Number of nodes on a level of a tree with that many leaves."""
    return -(-leaves // WIDTH ** level)


def position(level: int, index: int, leaves: int) -> int:
    """Place (from 0) of a node in the postorder log of a tree with that many leaves.

    The leaves before the node's last one, written in base eight, name the complete subtrees already in
    the log: digit ``d`` at place ``j`` stands for ``d`` subtrees with ``(8**(j + 1) - 1) / 7`` nodes each.
    """
    before, size, place = min((index + 1) * WIDTH ** level, leaves) - 1, 1, level
    while before:
        before, digit = divmod(before, WIDTH)
        place += digit * size
        size = size * WIDTH + 1
    return place


def _hash(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _builder(base: int):
    """Writes the nodes above an aligned range of nodes of level ``base``, in the order they complete."""
    def build(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("index")
        tree, total = nodes.tree.iloc[0], int(nodes.total.iloc[0])
        pending: list[list[str]] = [[] for _ in range(BUILDER_LEVELS)]
        log = []
        for index, node in zip(nodes["index"].tolist(), nodes.hash):
            level = base
            if base == 0:
                log.append((tree, total, 0, index, position(0, index, total), node))
            while level < base + BUILDER_LEVELS and nodes_at(level, total) > 1:
                run = pending[level - base]
                run.append(node)
                if len(run) < WIDTH and index + 1 < nodes_at(level, total):
                    break
                node, level, index = _hash(run), level + 1, index // WIDTH
                run.clear()
                log.append((tree, total, level, index, position(level, index, total), node))
        return pd.DataFrame(log, columns=["tree", "total", "level", "index", "position", "hash"])

    return build


def append_log(leaves: DataFrame) -> DataFrame:
    """``tree, total, level, index, position, hash`` of all nodes above and including the given leaves.

    ``leaves`` holds ``tree``, ``total`` (leaves of that tree), ``index`` (from 0 without gaps) and ``hash``.
    """
    largest = leaves.agg(F.max("total")).first()[0] or 0
    nodes, base, log = leaves.select("tree", "total", "index", "hash"), 0, None
    while log is None or WIDTH ** base < largest:
        # Dealt by block as well, so that a tree with most of the leaves is not built by one task.
        blocks = nodes.withColumn("block", F.shiftright("index", WIDTH_BITS * BUILDER_LEVELS)).repartition("tree", "block")
        built = materialize(blocks.groupBy("tree", "block").applyInPandas(_builder(base), LOG))
        log = built if log is None else log.union(built)
        base += BUILDER_LEVELS
        nodes = built.where(F.col("level") == base).select("tree", "total", "index", "hash")
    return log


def tree_roots(log: DataFrame) -> DataFrame:
    """``tree, hash``: the only node on the highest level of each tree, which ends its log."""
    return log.groupBy("tree").agg(F.max_by("hash", "position").alias("hash"))


def _paths(base: int):
    """Sibling hashes, level by level, of an aligned range of nodes of level ``base``; one row for each run
    of neighbours, which share everything above them."""
    def open_(key: tuple, log: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        tree, block = key
        total = int(log.total.iloc[0])
        at = dict(zip(log.position, log.hash))
        higher = [] if above.empty else above.path.iloc[0].tolist()

        def run_at(level: int, run: int) -> list[str]:
            upto = min((run + 1) * WIDTH, nodes_at(level, total))
            return [at[position(level, i, total)] for i in range(run * WIDTH, upto)]

        out = []
        first = int(block) << (WIDTH_BITS * (BUILDER_LEVELS - 1))
        for run in range(first, min(first + WIDTH ** (BUILDER_LEVELS - 1), -(-nodes_at(base, total) // WIDTH))):
            path, node = [], run
            for level in range(base + 1, base + BUILDER_LEVELS):
                if nodes_at(level, total) == 1:
                    break
                mates, slot = run_at(level, node // WIDTH), node % WIDTH
                path.append({"before": "".join(mates[:slot]), "after": "".join(mates[slot + 1:])})
                node //= WIDTH
            out.append((tree, run, run_at(base, run), path + higher))
        return pd.DataFrame(out, columns=["tree", "run", "members", "above"])

    return open_


def member_path(slot: Column) -> Column:
    """Steps from the member at ``slot`` (from 0) of a run up to the root: the hashes before and after it."""
    size = F.size("members")
    own = F.struct(F.concat_ws("", F.slice("members", F.lit(1), slot)).alias("before"),
                   F.concat_ws("", F.slice("members", slot + 2, size)).alias("after"))
    return F.when(size + F.size("above") > 1, F.concat(F.array(own), F.col("above"))).otherwise(F.array().cast(f"array<{STEP}>"))


def sibling_runs(log: DataFrame) -> DataFrame:
    """``tree, run, members, above``: the leaves of each tree in runs of eight, with the steps above the run."""
    largest = log.agg(F.max("total")).first()[0] or 0
    levels = [0]
    while WIDTH ** (levels[-1] + BUILDER_LEVELS) < largest:
        levels.append(levels[-1] + BUILDER_LEVELS)
    paths = log.sparkSession.createDataFrame([], f"tree string, block bigint, path array<{STEP}>")
    for base in reversed(levels):
        part = log.where(F.col("level").between(base, base + BUILDER_LEVELS - 1)).withColumn(
            "block", F.expr(f"shiftright(index, cast({WIDTH_BITS} * ({base + BUILDER_LEVELS} - level) as int))"))
        runs = part.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInPandas(_paths(base), RUNS)
        if base == 0:
            return runs
        runs = materialize(runs)
        paths = (runs.withColumn("slot", F.explode(F.sequence(F.lit(0), F.size("members") - 1)))
                 .select("tree", (F.col("run") * WIDTH + F.col("slot")).alias("block"), member_path(F.col("slot")).alias("path")))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to through the given steps."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: every value preceded by its length in UTF-8 bytes, a NULL as ``-``, so that no two
    different rows are hashed alike."""
    def field(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


@dataclass
class Manifest:
    """``leaves``: the given rows with their ``index`` in their tree; ``log``: the nodes of these trees.
    ``tops`` and ``top_log``: the same for the tree above, whose leaves are the roots of the others."""

    leaves: DataFrame
    log: DataFrame
    tops: DataFrame
    top_log: DataFrame


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``index`` (from 0 within ``tree``, in the order of the columns) and ``total``."""
    numbered = number_rows(rows)
    trees = numbered.groupBy("tree").agg(F.min("row_number").alias("_first"), F.count("*").alias("total"))
    return numbered.join(trees, "tree").withColumn("index", F.col("row_number") - F.col("_first")).drop("row_number", "_first")


def build_manifest(leaves: DataFrame) -> Manifest:
    """Builds the trees over ``leaves``: ``tree`` (never NULL), the columns that order a tree's leaves, and ``hash``."""
    numbered = _numbered(leaves)
    log = append_log(numbered)
    tops = materialize(_numbered(tree_roots(log).select(F.lit("").alias("tree"), F.col("tree").alias("member"), "hash")))
    return Manifest(numbered, log, tops, append_log(tops))


def _with_paths(leaves: DataFrame, log: DataFrame) -> DataFrame:
    """Adds ``path``: the steps from each leaf to the root of its tree."""
    runs = sibling_runs(log)
    return (leaves.withColumn("run", F.shiftright("index", WIDTH_BITS)).join(runs, ["tree", "run"])
            .withColumn("path", member_path((F.col("index") % WIDTH).cast("int"))).drop("run", "members", "above"))


def prove(manifest: Manifest) -> DataFrame:
    """The manifest's leaves with the root of their tree (``subroot``), the ``root`` of all, and ``path``."""
    trees = _with_paths(manifest.tops, manifest.top_log).select(
        F.col("member").alias("tree"), F.col("hash").alias("subroot"), F.col("path").alias("_top"), fold(F.col("hash"), F.col("path")).alias("root"))
    return (_with_paths(manifest.leaves, manifest.log).join(materialize(trees), "tree")
            .withColumn("path", F.concat("path", "_top")).drop("_top"))


def audit_documents(documents: DataFrame, received: str = "received_text") -> DataFrame:
    """Proves for every document whether the text received later is the one the manifest was built from.

    Takes ``doc_id, source, lang, n_chars, text`` and the received text; other columns are ignored. Returns
    ``doc_id``, its digest ``leaf``, the root of its language ``subroot``, the manifest's ``root``, the
    proof's digest ``proof_sha256``, ``folded_root`` (where the received text leads) and ``verified``.

    Leaves are ordered by ``doc_id`` (NULL first) within their language; NULL is a language of its own and
    comes first. Rows that share a ``doc_id`` are ordered by their digests, and equal rows are leaves of
    their own. NULL and empty texts differ. An empty table gives an empty result.
    """
    digest = lambda text: row_digest("doc_id", "source", "lang", "n_chars", text)
    # A mark before the name keeps a NULL language apart from every name, and first.
    leaves = materialize(documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"), F.col("doc_id").cast("bigint"),
        digest("text").alias("hash"), digest(received).alias("received")))
    proven = prove(build_manifest(leaves))
    siblings = F.concat_ws("", F.transform("path", lambda step: F.concat(step.before, step.after)))
    return proven.select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("received"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
