"""Running sums within groups without sorting a whole group in one task.

As with ranks, each group is cut into buckets along its order. Rows are summed within their bucket, and a
small table of bucket totals gives each bucket what all earlier ones add up to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(rows: DataFrame, group: Sequence[str], order: Sequence[Column], bucket: Column, value: str,
                out: str, dtype: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the row's group up to and including the row, as ``dtype``.

    ``order`` must be a total order within each group, and ``bucket`` must never decrease along it; NULL
    buckets come first. NULL values add nothing.
    """
    keys = [*group, "_bucket"]
    cut = rows.withColumn("_bucket", bucket)
    own = F.sum(F.coalesce(F.col(value), F.lit(0))).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy(*group).orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(*keys).agg(F.sum(value).alias("_total"))
    before = totals.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.sum("_total").over(earlier).alias("_before"))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return cut.withColumn("_own", own).join(before, same).select(
        *rows.columns, (F.col("_own") + F.coalesce("_before", F.lit(0))).cast(dtype).alias(out))


def running_max(rows: DataFrame, group: Sequence[str], order: Sequence[Column], bucket: Column, values: Sequence[str]) -> DataFrame:
    """Replace each of ``values`` by its greatest value in the row's group up to and including the row.

    Takes ``order`` and ``bucket`` like ``running_sum``. NULL values are passed over; before the first value
    the result is NULL. Of a column that grows along ``order`` this is the latest value.
    """
    keys = [*group, "_bucket"]
    cut = rows.withColumn("_bucket", bucket)
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    tops = cut.groupBy(*keys).agg(*[F.max(v).alias(f"_top_{v}") for v in values])
    before = tops.select(*[F.col(k).alias(f"_of_{k}") for k in keys], *[F.max(f"_top_{v}").over(earlier).alias(f"_before_{v}") for v in values])
    own = cut.select("*", *[F.max(v).over(upto).alias(f"_own_{v}") for v in values])
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return own.join(before, same).select(*[
        F.greatest(f"_own_{c}", f"_before_{c}").alias(c) if c in values else F.col(c) for c in rows.columns])
