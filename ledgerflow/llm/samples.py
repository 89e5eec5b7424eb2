"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int) -> DataFrame:
    """``doc_id, text`` and the label of at most ``rows`` labelled documents that are not held out.

    The labels are drawn by a hash of ``doc_id``, always the same ones. Their number is bounded, so they
    are broadcast and the table of texts is read in place, without a shuffle. NULL labels are left out; a
    document labelled both ways appears with both.
    """
    drawn = (labels.select(F.col("doc_id").cast("bigint"), F.col(label).cast("int")).where(f"{label} is not null and doc_id is not null")
             .where(~held_out).distinct().orderBy(F.xxhash64("doc_id"), label).limit(rows))
    return materialize(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
