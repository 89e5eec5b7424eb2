"""Packs documents into training sequences of fixed length without cutting those that fit.

Pieces are placed longest first, each into the tightest open sequence that has room for it and does not
conflict: copies of one text never meet in a sequence, and no source fills one alone. Open sequences are
ordered by the room left. The search starts at the smallest sufficient room and moves on to the next until
a compatible sequence is found; every sequence carries bitmaps of the sources and copy groups it holds.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize

CAPACITY = 2048
PER_SOURCE = 4
BLOCK_ROWS = 8192
WORD = "[^ \\t-\\r]+"


class Packer:
    """Best-fit packing into bins of ``capacity``; each bin takes at most ``per_source`` pieces of a source and
    one piece of a copy group."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set while some bin has room r
        self.groups: list[int] = []
        self.sources: list[list[int]] = []

    def place(self, size: int, source: int, group: int) -> tuple[int, int]:
        """Bin and offset for a piece. ``source`` and ``group`` are bits; group 0 conflicts with nothing."""
        later = self.rooms >> size << size
        while later:
            room = (later & -later).bit_length() - 1
            bins = self.open[room]
            for i in range(len(bins) - 1, -1, -1):
                b = bins[i]
                if not self.groups[b] & group and not self.sources[b][-1] & source:
                    bins[i] = bins[-1]
                    bins.pop()
                    if not bins:
                        self.rooms &= ~(1 << room)
                    return self._put(b, room, size, source, group)
            later &= later - 1
        self.groups.append(0)
        self.sources.append([0] * self.per_source)
        return self._put(len(self.groups) - 1, self.capacity, size, source, group)

    def _put(self, b: int, room: int, size: int, source: int, group: int) -> tuple[int, int]:
        self.groups[b] |= group
        planes = self.sources[b]
        # Plane k holds the sources with more than k pieces here.
        for k in range(self.per_source):
            if not planes[k] & source:
                planes[k] |= source
                break
        left = room - size
        if left:
            self.open[left].append(b)
            self.rooms |= 1 << left
        return b, self.capacity - room


def pack_block(sizes: list[int], sources: list, groups: list, capacity: int, per_source: int) -> list[tuple[int, int]]:
    """Bin and offset of every piece of one block, longest pieces first."""
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    counts = Counter(groups)
    group_bit: dict = defaultdict(int)
    for g, n in counts.items():
        if n > 1:
            group_bit[g] = 1 << len(group_bit)
    packer, out = Packer(capacity, per_source), [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        out[i] = packer.place(sizes[i], source_bit[sources[i]], group_bit.get(groups[i], 0))
    return out


def _pack(capacity: int, per_source: int):
    def packed(rows: list[tuple]) -> pa.RecordBatch:
        block, doc, piece, size, source, group, text = zip(*rows)
        places = pack_block(size, source, group, capacity, per_source)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(size, pa.int32()), pa.array(block, pa.int64()),
             pa.array([b for b, _ in places], pa.int32()), pa.array([at for _, at in places], pa.int32()), pa.array(text, pa.string())],
            ["doc_id", "piece", "n_words", "block", "sequence", "position", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and rows[-1][0] != row[0]:
                    yield packed(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield packed(rows)

    return run


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each piece of each document and where it goes: ``doc_id, piece, n_words, block, sequence, position, text``.

    Sizes are words. A document longer than ``capacity`` is cut into full pieces and a rest; others stay
    whole. A sequence is known by ``block`` and ``sequence``, and ``position`` is the piece's first word in it;
    its text is that of its pieces in this order. Together the pieces of a document are its text, unchanged.
    Rows are dealt by hash into blocks of about ``block_rows`` pieces that are packed on their own, so a
    large source or copy group is spread over all blocks. Texts without words (NULL, empty, blank) need no
    room and get no row. NULL sources count as one source; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = documents.select(
        F.col("doc_id").cast("bigint"), text.alias("text"), F.regexp_count(text, F.lit(WORD)).alias("words"),
        F.xxhash64("source").alias("source"), F.xxhash64(text).alias("copies"))
    # Words with the white space around them, so that nothing of a long text is lost between its pieces.
    words = F.regexp_extract_all("text", F.lit(f"[ \\t-\\r]*+{WORD}+[ \\t-\\r]*+"), F.lit(0))
    cut = F.when(F.col("words") <= capacity, F.array("text")).otherwise(F.transform(F.array(words), lambda found: F.transform(
        F.sequence(F.lit(1), F.size(found), F.lit(capacity)), lambda start: F.array_join(F.slice(found, start, capacity), "")))[0])
    pieces = materialize(sized.where("words > 0").select(
        "doc_id", "source", "copies", "words", F.posexplode(cut).alias("piece", "part"))
        .select("doc_id", "piece", F.col("part").alias("text"), F.least(F.col("words") - F.col("piece") * capacity, F.lit(capacity)).alias("size"), "source",
                F.xxhash64("copies", "piece").alias("copies")))
    blocks = max(1, -(-pieces.count() // block_rows))
    block = F.pmod(F.xxhash64("doc_id", "piece", "copies"), F.lit(blocks))
    return (pieces.select(block.alias("block"), "doc_id", "piece", "size", "source", "copies", "text")
            .repartition("block").sortWithinPartitions("block", "doc_id", "piece", "copies")
            .mapInArrow(_pack(capacity, per_source),
                        "doc_id bigint, piece int, n_words int, block bigint, sequence int, position int, text string"))
