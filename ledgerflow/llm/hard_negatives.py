"""Hard negatives for contrastive training: vectors of another class that score almost as high as a positive.

Every positive of an anchor opens a window of scores for its negatives, from a share of its own score up to
that score. Windows of one anchor overlap, so the positives' scores cut the score axis into disjoint slots
and each slot keeps its best vectors only. Blocks of vectors do this on their own and their slots are merged
slot by slot. Read from the window's upper end downwards, the slots' contents are one descending list, of
which each window takes the beginning.

Anchors are compared with all vectors in blocks: each vector that travels is used for a whole block of scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize

BLOCK_ROWS, ANCHOR_ROWS, SCORES_AT_ONCE = 16_384, 4_096, 2_000_000
POSITIVES = "anchor_id bigint, vec_id bigint, score bigint"
NEGATIVES = "anchor_id bigint, slot int, vec_id bigint, score bigint"
LONG = np.iinfo(np.int64)


def _matrices(*tables: pd.DataFrame) -> list[np.ndarray]:
    """The vectors of the tables, as floats while every inner product is exact, else as whole numbers."""
    arrays = [np.array(t.vector.tolist(), dtype=float).reshape(len(t), -1) for t in tables]
    if np.prod([np.abs(a).max(initial=1) for a in arrays]) * max(arrays[0].shape[1], 1) >= 2 ** 53:
        arrays = [np.array([[int(x) for x in v] for v in t.vector], dtype=object).reshape(len(t), -1) for t in tables]
    return arrays


def _best(scores: np.ndarray, which: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest of the chosen scores; of equal ones the first."""
    if len(which) > 4 * k:
        which = which[scores[which] >= np.partition(scores[which], len(which) - k)[len(which) - k]]
    return which[np.argsort(-scores[which], kind="stable")[:k]]


def _scan(vectors: pd.DataFrame, anchors: pd.DataFrame):
    """Each anchor of a block with its scores against a block of vectors, which come in the order of their ids."""
    if anchors.empty or vectors.empty:
        return
    matrix, asked = _matrices(vectors, anchors)
    step = max(1, SCORES_AT_ONCE // len(matrix))
    for start in range(0, len(asked), step):
        for anchor, scores in zip(anchors.iloc[start:start + step].itertuples(), asked[start:start + step] @ matrix.T):
            yield anchor, scores


def _positives(k: int):
    def run(vectors: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        vectors, found = vectors.sort_values("vec_id"), []
        ids, labels = vectors.vec_id.to_numpy(), vectors.label.to_numpy()
        for anchor, scores in _scan(vectors, anchors):
            own = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))
            found += [(anchor.vec_id, ids[i], min(max(int(scores[i]), LONG.min), LONG.max)) for i in _best(scores, own, k)]
        return pd.DataFrame(found, columns=["anchor_id", "vec_id", "score"]).astype("int64")

    return run


def _slots(k: int, low: int, high: int):
    """The best vectors of other classes per slot. Slot ``i`` holds what fits the i-th highest upper limit
    but not the next; nothing below the lowest window is kept."""
    def run(vectors: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        vectors, found = vectors.sort_values("vec_id"), []
        ids, labels = vectors.vec_id.to_numpy(), vectors.label.to_numpy()
        for anchor, scores in _scan(vectors, anchors):
            limits = [int(x) for x in anchor.limits]
            others = labels != anchor.label
            upper = [high * x // 100 for x in limits] + [-(-low * limits[-1] // 100) - 1]
            for slot, (top, bottom) in enumerate(zip(upper, upper[1:])):
                inside = np.flatnonzero(others & (scores <= top) & (scores > bottom))
                found += [(anchor.vec_id, slot, ids[i], min(int(scores[i]), LONG.max)) for i in _best(scores, inside, k)]
        return pd.DataFrame(found, columns=["anchor_id", "slot", "vec_id", "score"]).astype("int64")

    return run


def _against_all(vectors: DataFrame, anchors: DataFrame, blocks: int, scan, schema: str) -> DataFrame:
    """Runs ``scan`` on every block of vectors with every block of anchors of the same length."""
    groups = max(1, -(-anchors.count() // ANCHOR_ROWS))
    keys = ["length", "block", "group"]
    asked = (anchors.withColumn("group", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = asked.toDF(*asked.columns)  # columns of its own: both sides stem from the same table
    offered = vectors.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    return offered.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(scan, schema)


def _leading(hits: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                        high: int = 100, scale: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)`` and scores are integer inner products with the anchor, ties going
    to smaller ids. An anchor (a row for which ``is_anchor`` holds) has its best ``positives`` other vectors of
    the same ``label``. For each of them the best ``negatives`` vectors of other labels are returned whose
    score lies between ``low`` and ``high`` percent of the positive's, all if there are fewer; so positives
    with a negative score have none. ``high`` is at most 100.

    Rows without an id or label and vectors that are NULL or hold NULL or non-finite components take no part;
    vectors of different length never meet. A repeated row counts as often as it occurs among positives and
    negatives, and once as an anchor. Scores beyond 64 bits count as the largest that fit. An empty table gives
    an empty result.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    clean = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    blocks = max(1, -(-clean.count() // block_rows))
    vectors = materialize(clean.select(
        F.col("vec_id").cast("bigint"), "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks")))
    anchors = vectors.where("asks").drop("asks", "block").dropDuplicates(["vec_id"])
    vectors = vectors.drop("asks")
    found = materialize(_leading(_against_all(vectors, anchors, blocks, _positives(positives), POSITIVES), ["anchor_id"], positives))
    limits = (found.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.sort_array(F.collect_set("score"), asc=False).alias("limits")))
    slots = _leading(_against_all(vectors, anchors.join(limits, "vec_id"), blocks, _slots(negatives, low, high), NEGATIVES),
                     ["anchor_id", "slot"], negatives)
    # At most positives * negatives entries an anchor, from the highest score down.
    lists = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("below"), F.col("vec_id").alias("negative_id")))).alias("hits"))
    share = lambda score, percent: score.cast("decimal(20,0)") * percent
    fits = lambda hit: share(-hit.below, 100) <= share(F.col("positive_score"), high)
    near = lambda hit: share(-hit.below, 100) >= share(F.col("positive_score"), low)
    pairs = found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).join(lists, "anchor_id")
    return (pairs.select("anchor_id", "positive_id", "positive_score",
                         F.posexplode(F.filter(F.slice(F.filter("hits", fits), 1, negatives), near)).alias("at", "hit"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), "hit.negative_id", "positive_score",
                    (-F.col("hit.below")).alias("negative_score")))
