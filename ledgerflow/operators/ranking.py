"""Exact ranks within groups without funnelling a whole group through one task.

``Window.partitionBy(group).orderBy(...)`` sorts every group in a single task, which breaks down when
one group holds a large share of the rows, and a window with no partition at all runs in one task.
``rank_within`` ranks in two phases instead: rows are split by (group, bucket), where the bucket is
a monotone function of the sort key (for instance the hour of a timestamp or a block of ids); each
(group, bucket) is ranked on its own; a small table of per-bucket counts gives each bucket its
offset. The result equals ``row_number()`` over the group, and no task holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import epoch_micros


def time_bucket(c: str | Column, seconds: int = 3600) -> Column:
    """Bucket of a timestamp: whole ``seconds``-wide slices of the epoch (NULL stays NULL)."""
    return F.floor(epoch_micros(c) / F.lit(seconds * 1_000_000))


def id_bucket(c: str | Column, width: int = 1_000_000) -> Column:
    """Bucket of an integer key: consecutive blocks of ``width`` values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(width))


def rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                bucket: Column, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its group under ``order``.

    ``order`` must be a total order within each group (end it with a unique key), and ``bucket``
    must never decrease along it. NULL buckets sort first, matching ascending NULLS FIRST keys.
    """
    group_cols = list(group_cols)
    bkt = "_rank_bucket"
    tagged = df.withColumn(bkt, bucket)
    local = tagged.withColumn(
        "_rank_local", F.row_number().over(Window.partitionBy(*group_cols, bkt).orderBy(*order)))
    counts = tagged.groupBy(*group_cols, bkt).agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.partitionBy(*group_cols).orderBy(F.col(bkt).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, bkt, F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_off"))
    keys = [*group_cols, bkt]
    joined = local.join(offsets, on=[local[k].eqNullSafe(offsets[k]) for k in keys], how="inner")
    out_cols = [local[c] for c in df.columns]
    return joined.select(*out_cols, (offsets["_rank_off"] + local["_rank_local"]).alias(rank_col))
