"""One page of an ordered result, with the total count and the page count.

Only the first ``page * limit`` rows are ever sorted (a bounded top-k per task, then a merge), so
the cost grows with the page number, not with the table. Positions within the page are assigned
over at most ``limit`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def paginate(df: DataFrame, order: Sequence[Column], page: int = 1, limit: int = 25,
             pos_col: str = "pos", overall_pos: bool = False) -> DataFrame:
    """Rows at 1-based positions ``(page-1)*limit+1 .. page*limit`` under ``order``.

    Adds ``pos`` (within the page, or overall with ``overall_pos``), ``total`` (rows before paging)
    and ``pages`` (``ceil(total / limit)``).
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    start = (page - 1) * limit
    rows = df.orderBy(*order).offset(start).limit(limit)
    local = F.row_number().over(Window.orderBy(*order))
    pos = (local + F.lit(start)) if overall_pos else local
    total = df.agg(F.count(F.lit(1))).scalar()
    return rows.select("*", pos.cast("bigint").alias(pos_col), total.alias("total"),
                       F.ceil(total / F.lit(limit)).cast("bigint").alias("pages"))
