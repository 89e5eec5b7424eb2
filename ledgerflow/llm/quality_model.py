"""A quality classifier on word vectors built by random indexing.

Every word owns a fixed sparse random vector. A word's meaning vector is the sum of the random vectors
of its neighbours over the whole corpus, gathered in a table of fixed size indexed by word hash. Next to
the words themselves their shapes count ("Word,", "WORD!!" and "word***" are three shapes), so unseen words
carry information too. A document is the mean of its words' vectors; a two-layer network turns it into a
probability, which a temperature fitted on unseen documents calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.samples import labelled_sample
from ledgerflow.llm.words import WordReader, Words, mix

SLOTS, SIZE, NONZERO = 1 << 14, 32, 4
SLICES = 16
# Lower-case letter, capital, digit, white space, and punctuation as itself.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123], _SHAPE[128:], _SHAPE[65:91], _SHAPE[48:58] = ord("a"), ord("a"), ord("A"), ord("0")


def shapes(words: Words, reader: WordReader) -> np.ndarray:
    """Hash of each word's shape: the kinds of its characters, runs of one kind taken as one."""
    kinds = _SHAPE[words.bytes]
    keep = np.ones(len(kinds), dtype=bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[words.starts] = True
    place = np.cumsum(keep)
    return reader.hash_spans(kinds[keep], place[words.starts] - 1, place[words.ends - 1])


def slots(words: Words, reader: WordReader) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the words and of their shapes; the table's upper half is for shapes."""
    half = np.uint64(SLOTS // 2)
    return (words.hashes % half).astype(np.int64), (shapes(words, reader) % half + half).astype(np.int64)


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of each slot's random vector."""
    bits = mix(np.arange(SLOTS * NONZERO, dtype=np.uint64)).reshape(SLOTS, NONZERO)
    return (bits % np.uint64(SIZE)).astype(np.int64), np.where(bits >> np.uint64(63), 1.0, -1.0)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader, (places, signs) = WordReader(), _random_vectors()
    table = np.zeros(SLOTS * SIZE)
    for batch in batches:
        for words in reader.read(batch.column(0)):
            word, shape = slots(words, reader)
            inner = np.ones(len(word), dtype=bool)
            inner[words.bounds[:-1][words.bounds[:-1] < len(word)]] = False
            at = np.flatnonzero(inner)
            for row, near in ((word[at], word[at - 1]), (word[at - 1], word[at]), (shape[at], shape[at - 1]), (shape[at - 1], shape[at])):
                for k in range(NONZERO):
                    table += np.bincount(row * SIZE + places[near, k], weights=signs[near, k], minlength=SLOTS * SIZE)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(SLICES), pa.int32()), pa.array(list(table.reshape(SLICES, -1)), pa.list_(pa.float64()))], ["slice", "sums"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[k] = total.get(k, 0) + sums.values.to_numpy()
    yield pa.RecordBatch.from_arrays(
        [pa.array(total.keys(), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))], ["slice", "sums"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The vector table over all texts. Each task sums its own part, so what is moved and held depends on the
    number of tasks and the table's size, not on the vocabulary."""
    kind = "slice int, sums array<double>"
    parts = texts.select("text").mapInArrow(_gather, kind).repartition(SLICES, "slice").mapInArrow(_add, kind).collect()
    table = np.zeros((SLICES, SLOTS * SIZE // SLICES))
    for row in parts:
        table[row["slice"]] += row["sums"]
    table = table.reshape(SLOTS, SIZE)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            for words in reader.read(batch.column(1)):
                counts = np.diff(words.bounds)
                owner = np.repeat(np.arange(len(counts)), counts)
                parts = []
                for rows in slots(words, reader):
                    sums = np.zeros((len(counts), SIZE))
                    filled = counts > 0
                    if filled.any():
                        sums[filled] = np.add.reduceat(table[rows], words.bounds[:-1][filled], axis=0)
                    parts.append(sums / np.maximum(counts, 1)[:, None])
                fresh = np.unique(owner * SLOTS + slots(words, reader)[0])
                distinct = np.bincount(fresh // SLOTS, minlength=len(counts)) / np.maximum(counts, 1)
                again = np.bincount(owner[1:][words.hashes[1:] == words.hashes[:-1]], minlength=len(counts)) / np.maximum(counts, 1)
                features = np.hstack([*parts, np.log1p(counts)[:, None], distinct[:, None], again[:, None]]).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first_row, len(counts)), pa.array(list(features), pa.list_(pa.float32()))], ["doc_id", "features"])

    return run


@dataclass
class Network:
    """Standardises its input, then one hidden layer and one output unit."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 0) -> Network:
    """Fits by Adam on four fifths of the rows; the rest choose the temperature and the best epoch.

    With fewer than ten rows, or a single class, every probability is the share of ones among them (a half
    without any rows)."""
    if len(y) < 10 or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        width = x.shape[1]
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))])])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    check, fit = order[:len(y) // 5], order[len(y) // 5:]
    net = Network(x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-6,
                  [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
    scaled = (x - net.mean) / net.scale
    first, second = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    best, best_weights, step = np.inf, net.weights, 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // 128)):
            w1, b1, w2, b2 = net.weights
            inner = np.tanh(scaled[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2[0], -500, 500))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - inner ** 2)
            slopes = [scaled[rows].T @ back + 1e-4 * w1, back.sum(axis=0), inner.T @ error + 1e-4 * w2, np.array([error.sum()])]
            step += 1
            for i, g in enumerate(slopes):
                first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.999 * second[i] + 0.001 * g * g
                move = first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
                net.weights[i] = net.weights[i] - 0.005 * move
        loss = log_loss(net.logits(x[check]), y[check])
        if loss < best:
            best, best_weights = loss, list(net.weights)
    net.weights = best_weights
    logits = net.logits(x[check])
    net.temperature = float(min(np.geomspace(0.25, 8, 60), key=lambda t: log_loss(logits / t, y[check])))
    return net


def _score(network: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.probability(x), pa.float64())], ["doc_id", "score"])

    return run


def fit_quality(documents: DataFrame, labels: DataFrame, held_out: Column, sample_rows: int = 20_000) -> tuple[np.ndarray, Network]:
    """The word vectors of all documents, and the network fitted on at most ``sample_rows`` labelled ones."""
    table = word_vectors(documents)
    sample = labelled_sample(documents, labels, "quality", held_out, sample_rows)
    known = sample.select(F.col("quality").cast("bigint"), "text").mapInArrow(_pool(table), "doc_id bigint, features array<float>").toPandas()
    x = np.array(known.features.tolist(), dtype=float).reshape(len(known), 2 * SIZE + 3)
    return table, train(x, known.doc_id.to_numpy(float))


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7, sample_rows: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, in one row per input row.

    ``score`` is the probability of quality label 1. Learns only from labelled documents for which
    ``held_out`` (over ``doc_id``) is false. NULL counts as an empty text; an empty text is scored like any
    other, by its length. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    table, network = fit_quality(documents, labels, held_out, sample_rows)
    pooled = documents.mapInArrow(_pool(table), "doc_id bigint, features array<float>")
    return (pooled.mapInArrow(_score(network), "doc_id bigint, score double")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def keep_quality(documents: DataFrame, corpus: DataFrame, labels: DataFrame, threshold: float = 0.5, sample_rows: int = 20_000) -> DataFrame:
    """The rows whose text scores ``threshold`` or more, with their columns unchanged.

    Learns from the labelled documents of ``corpus``, up to ``sample_rows``. It should hold poor documents too,
    so not only those that earlier filters kept. Without any labels every row is kept.
    """
    table, network = fit_quality(corpus, labels, F.lit(False), sample_rows)
    pool = _pool(table)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            column = pa.array(texts, pa.large_string())
            batches = pool(iter([pa.RecordBatch.from_arrays([pa.nulls(len(column), pa.int64()), column], ["doc_id", "text"])]))
            x = [b.column(1).flatten().to_numpy().reshape(b.num_rows, -1) for b in batches]
            yield pd.Series(network.probability(np.concatenate(x)) if x else [], dtype=float)

    return documents.where(score(F.col("text").cast("string")) >= threshold)
