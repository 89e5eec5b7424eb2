"""Words of many texts at once, as numpy arrays over the bytes of an Arrow string column.

A word is a run of bytes other than the six ASCII white-space characters. UTF-8 never uses those
bytes inside a longer character, so working on bytes gives the same words as working on characters.
Each word is known by a 64-bit hash; the texts themselves are never copied into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit (splitmix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Words:
    """Words of consecutive texts: word ``i`` spans bytes ``starts[i]:ends[i]``; text ``t`` of the
    column's rows ``first_row + t`` holds words ``bounds[t]:bounds[t + 1]``."""

    first_row: int
    bytes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


class WordReader:
    """Splits Arrow string columns into ``Words``, about ``CHUNK_BYTES`` of text at a time.

    A text is never split: one longer than the chunk size forms a chunk of its own. Nulls count as
    empty texts. With ``fold`` the letters A-Z are hashed as a-z.
    """

    def __init__(self, fold: bool = True):
        self.fold = fold
        self.up = _powers(_BASE, CHUNK_BYTES)
        self.down = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), CHUNK_BYTES)

    def read(self, column: pa.Array) -> Iterator[Words]:
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)
        row = 0
        while row < len(column):
            upto = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
            upto = min(max(upto, row + 1), len(column))
            yield self._split(row, data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row])
            row = upto

    def hash_spans(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the non-empty spans ``starts[i]:ends[i]``: equal spans get equal hashes wherever they lie."""
        sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[text] * self.up[:len(text)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def _split(self, first_row: int, text: np.ndarray, offsets: np.ndarray) -> Words:
        n = len(text)
        if n > len(self.up):
            self.up = _powers(self.up[1], n)
            self.down = _powers(self.down[1], n)
        inside = ~_SPACE[text]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < n]
        begins[edges] = inside[edges]
        finishes = inside.copy()
        finishes[:-1] &= ~inside[1:]
        lasts = offsets[1:][offsets[1:] > offsets[:-1]] - 1
        finishes[lasts] = inside[lasts]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        hashes = self.hash_spans(_FOLD[text] if self.fold else text, starts, ends)
        return Words(first_row, text, starts, ends, np.searchsorted(starts, offsets), hashes)


@dataclass
class ShingleSets:
    """Sorted distinct shingle hashes of consecutive texts: text ``t`` owns ``values[bounds[t]:bounds[t + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    total = np.full(max(len(words) - width + 1, 0), width, dtype=np.uint64)
    for k in range(width if len(total) else 0):
        total = mix(total * _BASE + words[k:len(words) - width + 1 + k])
    return total


def shingle_sets(words: Words, size: int) -> ShingleSets:
    """Every text's distinct runs of ``size`` words. A text with fewer words is one run as a whole;
    one without words has an empty set."""
    counts = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(owner))
    found, of = [], []
    for width in range(1, size + 1):
        whole = counts >= size if width == size else counts == width
        if not whole.any():
            continue
        start = at[whole[owner] & (at + width <= words.bounds[1:][owner])]
        found.append(_runs(words.hashes, width)[start])
        of.append(owner[start])
    if not found:
        return ShingleSets(np.zeros(0, dtype=np.uint64), np.zeros(len(counts) + 1, dtype=np.int64))
    values, of = np.concatenate(found), np.concatenate(of)
    if len(found) > 1:
        order = np.argsort(of, kind="stable")
        values, of = values[order], of[order]
    bounds = np.searchsorted(of, np.arange(len(counts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
    return ShingleSets(values[new], np.searchsorted(of[new], np.arange(len(counts) + 1)))
