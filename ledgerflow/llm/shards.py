"""A reproducible shuffle of a table into shards, without sorting rows by random numbers.

Every row has a global row number. A Feistel network over the smallest even number of bits that holds
all row numbers, repeated until it lands inside the table again ("cycle walking"), is a permutation of
them, so a row's place in the shuffle is computed from its number and a seed alone, and a place leads
back to its row number. Shards take the shuffled places in turn: their counts differ by one at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import mix
from ledgerflow.session import shared_dir

ROUNDS = 6


def _network(x: np.ndarray, half: int, seed: int, rounds: range) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & mask
    forward = rounds.step > 0
    for k in rounds:
        key = np.uint64((seed * ROUNDS + k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        if forward:
            left, right = right, left ^ (mix(right + key) & mask)
        else:
            left, right = right ^ (mix(left + key) & mask), left
    return (left << np.uint64(half)) | right


def _walk(numbers: np.ndarray, total: int, seed: int, rounds: range) -> np.ndarray:
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    out = np.asarray(numbers, dtype=np.uint64).copy()
    open_ = np.arange(len(out))
    while len(open_):
        out[open_] = _network(out[open_], half, seed, rounds)
        open_ = open_[out[open_] >= total]
    return out.astype(np.int64)


def shuffled_place(row_number: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Places (from 0) that the rows numbered ``row_number`` (from 0) take among ``total`` shuffled rows."""
    return _walk(row_number, total, seed, range(ROUNDS))


def row_at_place(place: np.ndarray, total: int, seed: int) -> np.ndarray:
    """The row number found at each place: the inverse of ``shuffled_place``."""
    return _walk(place, total, seed, range(ROUNDS - 1, -1, -1))


def number_rows(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Adds ``row_number``, from 0 in the order of ``keys`` (by default all columns).

    The order, and so each number, does not depend on partitions or on the order in the files. Rows
    equal in every key are interchangeable; a random column lets a large group of them spread over
    several tasks. The ordered rows are written to the shared folder, as they are read twice.
    """
    keys = keys or rows.columns
    folder = shared_dir(rows.sparkSession, "ordered", uuid.uuid4().hex)
    (rows.withColumn("_tie", F.rand()).repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys)
     .select(*rows.columns, F.monotonically_increasing_id().alias("_at")).write.option("compression", "zstd").parquet(folder))
    ordered = rows.sparkSession.read.parquet(folder)
    # One row per task; an id holds its task's number above bit 33.
    counts = dict(ordered.groupBy(F.shiftright("_at", 33)).count().collect())
    before, starts = 0, []
    for task in range(max(counts, default=-1) + 1):
        starts.append(before)
        before += counts.get(task, 0)
    start = F.element_at(F.lit(starts or [0]).cast("array<bigint>"), (F.shiftright("_at", 33) + 1).cast("int"))
    return ordered.withColumn("row_number", start + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at")


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0, keys: list[str] | None = None) -> DataFrame:
    """Adds ``row_number``, ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 without gaps) to each row.

    Shard sizes differ by one row at most. The same rows and seed always give the same result, provided that
    rows equal in ``keys`` (by default all columns) are equal. Keys must be sortable and may hold NULLs (sorted first); repeated rows get places of their own. An
    empty table gives an empty result. Input columns called ``row_number``, ``shard`` or ``slot`` raise
    ``ValueError``: rename them first.
    """
    taken = {"row_number", "shard", "slot", "_at", "_tie"} & {c.lower() for c in rows.columns}
    if taken:
        raise ValueError(f"columns already present: {sorted(taken)}")
    numbered = number_rows(rows, keys)
    total = numbered.count()

    @F.pandas_udf("bigint")
    def place(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in parts:
            yield pd.Series(shuffled_place(numbers.to_numpy(), total, seed))

    return (numbered.withColumn("_at", place("row_number"))
            .withColumn("shard", (F.col("_at") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_at") / F.lit(shards)).cast("bigint")).drop("_at"))


def write_shards(rows: DataFrame, folder: str, shards: int = 16, seed: int = 0, keys: list[str] | None = None) -> DataFrame:
    """Writes the shuffled rows as Parquet, one subfolder ``shard=N`` for each shard, and returns the written table.

    Each file holds a run of slots in order, and tasks get equal shares of the rows, whatever the number of
    shards. ``folder`` must not exist yet. See ``shuffle_into_shards`` for the rest; an empty table is written
    as an empty one.
    """
    placed = shuffle_into_shards(rows, shards, seed, keys)
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.option("compression", "zstd").partitionBy("shard").parquet(folder))
    return rows.sparkSession.read.schema(placed.schema).parquet(folder)


def document_layout(documents: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Writes the documents with their texts into shards and describes what each shard holds.

    ``size`` is the number of UTF-8 bytes of the text plus 1 (NULL counts as empty) and ``text_crc32``
    their checksum. ``law`` is ``rows``: shard counts differ by one at most. ``grown_shard`` is NULL,
    since one more shard would move rows between all of them. Written are
    ``doc_id``, ``text``, a hash of the text and the row's place.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    folder = shared_dir(documents.sparkSession, "shards", uuid.uuid4().hex)
    written = write_shards(rows, folder, shards, seed, keys=["doc_id", "text_hash"])
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number")
