"""Removal of passages that occur earlier, in another document or in the same one.

A window is a fixed number of consecutive words. Comparing all windows would send every word once for each
window that covers it, so neighbouring windows travel together: each window is known by its minimiser, the
least hash of the short word runs in it, and consecutive windows with the same minimiser go as one piece of
text to the bucket of that minimiser. Equal windows have equal minimisers and so meet in one bucket, where
sorting brings them side by side and all but the earliest are marked.

Windows that already occurred earlier in the same part of a task's input are marked there and don't travel,
so a passage that is in a large share of all documents reaches its bucket a few times only. Windows are
compared by 128-bit fingerprints of their words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import WordReader, Words, mix
from ledgerflow.session import shared_dir

MINIMISER_WORDS = 3
_BASE = np.uint64(0x9E3779B97F4A7C15)
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)
# A place is a number: the hash of the text, then the word's number in 32 bits.
PLACE_BITS = 32
PIECE_NAMES = ["minimiser", "doc_id", "place", "piece"]
PIECES = "minimiser int, doc_id bigint, place bigint, piece binary"
SPANS = "length int, doc_id bigint, place bigint"


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words that start at each word, where there are so many; ``width`` is at least 1.

    Runs of one, two, four... words are joined as the binary digits of ``width`` say.
    """
    total, done, block, size, shift = None, 0, words, 1, int(_BASE)
    while True:
        if width & size:
            upto = max(len(words) - done - size + 1, 0)
            total = block[:upto] if total is None else total[:upto] * np.uint64(shift) + block[done:done + upto]
            done += size
        if done == width:
            return mix(total)
        block = block[:-size] * np.uint64(shift) + block[size:]
        size, shift = 2 * size, shift * shift % (1 << 64)


class Places:
    """Windows with two fingerprints each; ``doc_id`` and place tell which is earlier."""

    def __init__(self, *columns: np.ndarray):
        self.columns = columns

    @classmethod
    def of(cls, words: Words, at: np.ndarray, width: int, docs: np.ndarray, places: np.ndarray) -> Places:
        """The windows that start at the words ``at``, given the document and place at which each text begins."""
        text = np.searchsorted(words.bounds, at, side="right") - 1
        return cls(_runs(words.hashes, width)[at], _runs(mix(words.hashes ^ _OTHER), width)[at],
                   docs[text], places[text] + at - words.bounds[text])

    def take(self, which: np.ndarray) -> Places:
        return Places(*(c[which] for c in self.columns))

    def join(self, other: Places | None) -> Places:
        return self if other is None else Places(*map(np.concatenate, zip(self.columns, other.columns)))

    def compare(self, known: Places | None = None) -> tuple[np.ndarray, np.ndarray, Places]:
        """Which windows also start earlier, here or among ``known``; which are the first to hold their words;
        and the earliest of each window that occurs more than once.

        Windows at the same place of equal rows are not earlier than each other, but only one counts as first.
        """
        both = self if known is None else known.join(self)
        order = np.argsort(both.columns[0], kind="stable")
        equal = both.columns[0][order[1:]] == both.columns[0][order[:-1]]
        shared = np.zeros(len(order), dtype=bool)
        shared[1:] |= equal
        shared[:-1] |= equal
        some = order[shared]
        some = some[np.lexsort([c[some] for c in reversed(both.columns)])]
        a, b, *place = (c[some] for c in both.columns)
        new = np.ones(len(some), dtype=bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        earliest = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = np.zeros(len(some), dtype=bool)
        for c in place:
            later |= c != c[earliest]
        again, first = np.zeros(len(order), dtype=bool), np.ones(len(order), dtype=bool)
        again[some[later]] = True
        first[some[~new]] = False
        own = len(order) - len(self.columns[0])
        return again[own:], first[own:], both.take(some[np.unique(earliest[~new])])


def _spans(windows: Places, width: int) -> pa.RecordBatch:
    """Words covered by the given windows, neighbouring and overlapping windows joined."""
    doc, place = windows.columns[2:]
    order = np.lexsort([place, doc])
    doc, place = doc[order], place[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + width)
    starts = np.flatnonzero(new)
    length = place[np.append(starts[1:], len(order)) - 1] + width - place[starts]
    return pa.RecordBatch.from_arrays([pa.array(length.astype(np.int32)), pa.array(doc[starts]), pa.array(place[starts])], ["length", "doc_id", "place"])


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words that start a window inside their text, and the text of each."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    at = np.flatnonzero(np.arange(len(text)) + width <= words.bounds[1:][text])
    return at, text[at]


def _cut_pieces(width: int):
    """The pieces that travel, and the spans already known to repeat: rows without a piece, which hold the
    number of words instead of a minimiser."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, known = WordReader(fold=False), None
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.int64) << PLACE_BITS
            for words in reader.read(batch.column(2)):
                rows = slice(words.first_row, words.first_row + len(words.bounds) - 1)
                docs, begins = ids[rows], texts[rows]
                at, text = _windows(words, width)
                if not len(at):
                    continue
                places = Places.of(words, at, width, docs, begins)
                again, first, known = places.compare(known)
                if again.any():
                    spans = _spans(places.take(again), width)
                    yield pa.RecordBatch.from_arrays([*spans.columns, pa.nulls(len(spans), pa.binary())], PIECE_NAMES)
                at, text = at[first], text[first]
                if not len(at):
                    continue
                short = _runs(words.hashes, MINIMISER_WORDS)
                # The leftmost least run of each window.
                least = at + sliding_window_view(short, width - MINIMISER_WORDS + 1)[at].argmin(axis=1)
                new = np.ones(len(at), dtype=bool)
                new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1])
                starts = np.flatnonzero(new)
                ends = at[np.append(starts[1:], len(at)) - 1] + width - 1
                data, own = words.bytes.tobytes(), text[starts]
                pieces = [data[a:b] for a, b in zip(words.starts[at[starts]].tolist(), words.ends[ends].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(short[least[starts]].astype(np.uint32).view(np.int32)), pa.array(docs[own]),
                     pa.array(begins[own] + at[starts] - words.bounds[own]), pa.array(pieces, pa.binary())], PIECE_NAMES)

    return run


def _mark_repeats(width: int):
    """Spans of the windows that start earlier elsewhere, from pieces sorted by minimiser and place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, known, bucket = WordReader(fold=False), None, None
        for batch in batches:
            found = batch.filter(pc.is_null(batch.column(3)))
            yield pa.RecordBatch.from_arrays(found.columns[:3], ["length", "doc_id", "place"])
            batch = batch.filter(pc.is_valid(batch.column(3)))
            minimisers, docs, begins = (batch.column(i).to_numpy() for i in range(3))
            for words in reader.read(batch.column(3)):
                rows = slice(words.first_row, words.first_row + len(words.bounds) - 1)
                of = minimisers[rows]
                at, text = _windows(words, width)
                places = Places.of(words, at, width, docs[rows], begins[rows])
                again, first, _ = places.compare(known if of[0] == bucket else None)
                if again.any():
                    yield _spans(places.take(again), width)
                # The windows of an unfinished bucket go along, each of them once.
                rest = places.take(first & (of[text] == of[-1]))
                known = rest.join(known if bucket == of[0] == of[-1] else None)
                bucket = of[-1]

    return run


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch.column(1).cast(pa.large_binary()).to_pylist(), batch.column(2).to_pylist()):
            words = (text or b"").split()
            stay = np.ones(len(words), dtype=bool)
            for span in spans or ():
                stay[span["first"]:span["last"]] = False
            counts.append(len(words))
            removed.append(len(words) - int(stay.sum()))
            kept.append(b" ".join(words if not removed[-1] else [w for w, s in zip(words, stay.tolist()) if s]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])


def repeated_spans(documents: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, text_key, first, last``: runs of words (``last`` excluded) whose windows also start earlier.

    ``text_key`` is the hash of the text. Spans of one document may overlap.
    """
    keyed = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.hash("text").alias("text_key"), "text")
    pieces = keyed.mapInArrow(_cut_pieces(window), PIECES)
    spans = (pieces.repartition("minimiser").sortWithinPartitions("minimiser", "doc_id", "place")
             .mapInArrow(_mark_repeats(window), SPANS))
    first = F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    return spans.select("doc_id", F.shiftright("place", PLACE_BITS).cast("int").alias("text_key"), first.alias("first"),
                        (first + F.col("length")).alias("last"))


def drop_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each text without the words that a repeated passage covers.

    A passage of ``window`` words or more is removed wherever the same words also start earlier, that is in
    a document with a smaller ``doc_id`` or earlier in the same one. All texts are judged as given, not by
    what is left of others. The words that stay are joined by single spaces.

    Returns one row per input row; other columns are ignored. NULL, empty and blank texts have no words.
    Equal rows are treated alike: neither is earlier. Of different texts with the same ``doc_id`` the one
    with the smaller hash is earlier. Rows without a ``doc_id`` are returned whole and take no part. An
    empty table gives an empty result.
    """
    if window < MINIMISER_WORDS:
        raise ValueError(f"a window needs at least {MINIMISER_WORDS} words")
    spark = documents.sparkSession
    # A written table has a known size, so that the texts stay where they are if the spans are few. The spans are
    # gathered after they are read, so that they are dealt by text once, for that and for meeting the texts.
    folder = shared_dir(spark, "repeats", uuid.uuid4().hex)
    repeated_spans(documents, window).write.parquet(folder, compression="zstd")
    spans = spark.read.parquet(folder).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").withColumn("text_key", F.hash("text"))
    return texts.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(
        _cut_texts, "doc_id bigint, n_words bigint, n_removed bigint, text string")
