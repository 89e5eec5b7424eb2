"""Similarity self-join of texts by the Jaccard similarity of their word shingles.

The join is exact and never compares all pairs of documents:

1. **Routing.** Sets are put into bands of similar size. Two sets of a band that are similar enough
   differ in at most ``d`` shingles, so when each set is dealt by hash into more than ``d`` parts, at
   least one part is the same in both. Sets that share a part's hash are routed to the same family;
   families are the connected components of "shares a part", and no link leaves a family. One common
   phrase must not join unrelated texts, so parts with a single shingle are used only as a last resort.
2. **Tiles.** A family is cut into tiles of bounded size; one too large for a tile is spread over
   cells by size band and hash, and every pair of cells that may hold a link is a tile.
3. **Comparison.** Within a tile every set has a bitmap on which each shingle toggles one bit. Two
   bitmaps differ in at most as many bits as the sets differ in shingles, which bounds the overlap from
   above. Only pairs that pass, and are not connected already, have their sorted arrays intersected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components, spanning_forest
from ledgerflow.llm.words import WordReader, mix, shingle_sets
from ledgerflow.operators.sieve import sieve
from ledgerflow.session import materialize

BAND_RATIO = 1.3
TILE_SHINGLES = 8_000_000
# Routing keys that a task holds while it contracts them; more are contracted in several portions.
CONTRACT_KEYS = 1 << 20


# Ways to deal a set into parts: the hash to deal by, and the fewest shingles of a part that gives a key.
DEALS = ((0, 2), (1, 2), (2, 2), (3, 2), (0, 1), (0, 0))


def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each band, and the number of parts its sets are dealt into.

    There are always more parts than two linked sets can differ in. Where possible there are also, by the
    Poisson law, a seventh more parts with two shingles or more than that.
    """
    first = [1]
    while first[-1] < 1 << 40:
        first.append(max(first[-1] + 1, int(first[-1] * BAND_RATIO)))
    first = np.array(first)
    apart = 2 * (100 - percent) / (100 + percent)
    held = np.arange(12, 1, -0.1)
    fits = (1 - np.exp(-held) * (1 + held)) / held >= 1.15 * apart
    share = max(1.1 * apart, 1 / held[fits][0] if fits.any() else 0)
    return first, (share * (first[1:] - 1)).astype(np.int64) + 2


def part_keys(values: np.ndarray, owners: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Routing keys of the given sets, and the set each key belongs to.

    Sets near a band's upper end also get keys of the next band. A set is dealt in one way after the other
    until it has more parts with keys than a linked set can differ in. No link is lost: of two linked sets
    take the one that stops first. One of its last parts is the same in the other set, which was dealt in
    that way too.
    """
    first, parts = size_bands(percent)
    band = np.searchsorted(first, sizes, side="right") - 1
    keys, of = [], []
    for step in (0, 1):
        to = np.maximum(band + step, 0)
        dealt = sizes > 0
        if step:
            dealt &= 100 * sizes >= percent * first[to]
        differ = (100 - percent) * (sizes + np.minimum(first[to + 1] - 1, 100 * sizes // percent)) // (100 + percent)
        for salt, least in DEALS:
            if not dealt.any():
                break
            width = np.where(dealt, parts[to], 0)
            offset = np.concatenate([[0], np.cumsum(width)])
            mine = dealt[owners]
            place = mix(values[mine] + np.uint64(salt << 32)) % np.maximum(width, 1).astype(np.uint64)[owners[mine]]
            slot = offset[owners[mine]] + place.astype(np.int64)
            total = np.zeros(offset[-1], dtype=np.uint64)
            np.add.at(total, slot, mix(values[mine] + np.uint64(1)))
            held = np.bincount(slot, minlength=offset[-1])
            owner = np.repeat(np.arange(len(sizes)), width)
            place = (np.arange(offset[-1]) - offset[owner]).astype(np.uint64)
            # Larger parts of the first deal have their keys already when it is the turn of smaller ones.
            new = held >= 2 if least == 2 else held == least
            keys.append(mix(total + mix(place * np.uint64(4096) + (to[owner] * 4 + salt).astype(np.uint64)))[new])
            of.append(owner[new])
            dealt = dealt & (np.bincount(owner[held >= least], minlength=len(sizes)) <= differ)
    return np.concatenate(keys), np.concatenate(of)


def set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id per set, equal for equal sets."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _digest(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            for words in reader.read(batch.column(1)):
                sets = shingle_sets(words, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first_row, len(sets.sizes())), pa.array(sets.sizes()),
                     pa.array(set_ids(sets.values, sets.bounds))], ["doc_id", "n_shingles", "set_id"])

    return run


def contract(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer ``(key, id)`` pairs that connect the same keys and ids as the given ones.

    Ids that share keys, directly or through others, become one group. Each distinct key stays once, with the
    lowest id of its group; every other id stays with one of its keys, which leads it there.
    """
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    nodes, roots = spanning_forest(ids[1:][~new[1:]], ids[:-1][~new[1:]])
    lowest = ids[new]
    at = np.searchsorted(nodes, lowest)
    joined = at < len(nodes)
    joined[joined] = nodes[at[joined]] == lowest[joined]
    lowest[joined] = roots[at[joined]]
    distinct, first = np.unique(ids, return_index=True)
    first = first[np.isin(distinct, nodes, assume_unique=True)]
    return np.concatenate([keys[new], keys[first]]), np.concatenate([lowest, ids[first]])


def _route(size: int, percent: int):
    """Routing keys of the task's sets, contracted, so that a large group of copies sends its keys once a task."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        reader, routed = WordReader(), set()
        for batch in batches:
            for words in reader.read(batch.column(0)):
                sets = shingle_sets(words, size)
                sizes, ids = sets.sizes(), set_ids(sets.values, sets.bounds)
                fresh = sizes > 0
                for i, x in enumerate(ids.tolist()):
                    fresh[i] &= x not in routed
                    routed.add(x)
                owners = sets.owners()
                mine = fresh[owners]
                keys, of = part_keys(sets.values[mine], owners[mine], np.where(fresh, sizes, 0), percent)
                yield keys.view(np.int64), ids[of]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = 0, []

        def flush() -> pa.RecordBatch:
            keys, ids = contract(*(np.concatenate(part) for part in zip(*waiting)))
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], ["key", "set_id"])

        for keys, ids in pairs(batches):
            waiting.append((keys, ids))
            held += len(keys)
            if held >= CONTRACT_KEYS:
                yield flush()
                held, waiting = 0, []
        if held:
            yield flush()

    return run


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins neighbours in a stream sorted by key: sets that share a key become one tree."""
    a = b = np.zeros(0, dtype=np.int64)
    last_key = last_id = np.zeros(0, dtype=np.int64)
    for batch in batches:
        key = np.concatenate([last_key, batch.column(0).to_numpy()])
        ids = np.concatenate([last_id, batch.column(1).to_numpy()])
        same = (key[1:] == key[:-1]) & (ids[1:] != ids[:-1])
        if same.any():
            a, b = spanning_forest(np.concatenate([a, ids[1:][same]]), np.concatenate([b, ids[:-1][same]]))
        last_key, last_id = key[-1:], ids[-1:]
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["node", "root"])


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One bitmap per set, wide enough for the last and longest one, on which each value toggles one bit."""
    bits = 64
    while bits < 2 * len(sets[-1]) and bits < 1 << 16:
        bits *= 2
    maps = np.zeros((len(sets), bits // 64), dtype=np.uint64)
    for row, values in enumerate(sets):
        at, times = np.unique(values % np.uint64(bits), return_counts=True)
        at = at[times % 2 == 1]
        np.bitwise_or.at(maps[row], (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return maps


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For sorted arrays of distinct values: the lowest index reachable by links from each of them.

    Two arrays are linked when ``100 * intersection >= percent * union``. Runs in order of size, so
    that each array meets only those up to ``100 / percent`` times as long.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    label = np.arange(n)
    upto = np.searchsorted(100 * sizes, 100 * 100 * sizes // percent, side="right")
    begin = int(np.searchsorted(sizes, 1))
    while begin < n:
        # Only sets up to twice as long, and those they may be linked to, have bitmaps at a time: one long set
        # must not widen the bitmaps of all short ones.
        end = int(np.searchsorted(sizes, 2 * sizes[begin], side="right"))
        maps = _bitmaps([sets[i] for i in order[begin:upto[end - 1]]])
        for i in range(begin, end):
            rest = np.arange(i + 1, upto[i])
            rest = rest[label[rest] != label[i]]
            if not len(rest):
                continue
            apart = np.bitwise_count(maps[rest - begin] ^ maps[i - begin]).sum(axis=1, dtype=np.int64)
            for j in rest[apart * (100 + percent) <= (sizes[rest] + sizes[i]) * (100 - percent)]:
                if label[i] == label[j]:
                    continue
                both = np.concatenate([sets[order[i]], sets[order[j]]])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(both) - common):
                    low, high = sorted((label[i], label[j]))
                    label[label == high] = low
        begin = end
    out = np.empty(n, dtype=np.int64)
    out[order] = order[label]
    return out


def _compare(size: int, percent: int):
    def links(ids: list[int], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        reader, sets, names = WordReader(), [], []
        for words in reader.read(pa.array(texts, pa.large_string())):
            found = shingle_sets(words, size)
            names.extend(set_ids(found.values, found.bounds).tolist())
            sets.extend(found.values[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:]))
        mine = {name: s for name, s, expected in zip(names, sets, ids) if name == expected}
        names = np.array(list(mine), dtype=np.int64)
        root = linked(list(mine.values()), percent) if len(mine) > 1 else np.arange(len(mine))
        apart = root != np.arange(len(mine))
        return names[apart], names[root[apart]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, texts, found = None, [], [], [(np.zeros(0, dtype=np.int64),) * 2]
        for batch in batches:
            for t, i, text in zip(*(c.to_pylist() for c in batch.columns)):
                if t != tile and ids:
                    found.append(links(ids, texts))
                    ids, texts = [], []
                tile = t
                ids.append(i)
                texts.append(text)
        if ids:
            found.append(links(ids, texts))
        a, b = spanning_forest(*map(np.concatenate, zip(*found)))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["node", "root"])

    return run


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Adds the tiles each member of a family takes part in (see the module's notes)."""
    volume = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("cells"))
    # A little wider than the size ratio of linked sets, so that rounding can't put them two bands apart.
    band = F.floor(0.999999 * F.log(F.col("n_shingles")) / math.log(100.001 / percent)).cast("int")
    cell = F.pmod(F.col("set_id"), F.col("cells")).cast("int")
    other = F.sequence(F.lit(0), F.col("cells") - 1)
    tile = lambda low_band, low, high_band, high: F.xxhash64("family", low_band, low, high_band, high)
    near = F.concat(
        F.transform(other, lambda o: tile(band, F.least(cell, o), band, F.greatest(cell, o))),
        F.transform(other, lambda o: tile(band, cell, band + 1, o)),
        F.transform(other, lambda o: tile(band - 1, o, band, cell)))
    return (members.join(volume, "family")
            .withColumn("tile", F.explode(F.when(F.col("cells") == 1, F.array("family")).otherwise(near)))
            .select("tile", "doc_id", "set_id"))


def jaccard_components(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document its number of distinct shingles and the group of texts it is linked to.

    Two documents are linked when ``100 * intersection >= percent * union`` of their shingle sets;
    ``component_id`` is the smallest ``doc_id`` reachable by links, the document's own included.

    Takes ``doc_id, text`` (other columns are ignored) and returns ``doc_id, n_shingles,
    component_id``, one row per input row. Equal texts are always linked. NULL, empty and blank texts
    have no shingles and are linked with nothing. Rows with a NULL ``doc_id`` get a NULL component and
    take no part in links. An empty table gives an empty result.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    digest = materialize(documents.mapInArrow(
        _digest(shingle_words), "doc_id bigint, n_shingles bigint, set_id bigint"))
    # Read again rather than kept: the keys would take as much room as the texts.
    keys = documents.where("doc_id is not null").select("text").mapInArrow(
        _route(shingle_words, percent), "key bigint, set_id bigint")
    families = connected_components(
        keys.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(_sharing, "node bigint, root bigint"))
    sets = (digest.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles")))
    family = families.select(F.col("node").alias("set_id"), F.col("root").alias("family"))
    family = family.union(family.select("family", "family").distinct())
    members = materialize(sets.join(family, "set_id").select("set_id", "family", "n_shingles", F.col("first_id").alias("doc_id")))
    tiled = _tiles(members, percent).join(sieve(documents, "doc_id", members), "doc_id").select("tile", "set_id", "text")
    links = connected_components(
        tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(
            _compare(shingle_words, percent), "node bigint, root bigint"))
    rooted = sets.join(links.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_set = rooted.join(lowest, "root").select("set_id", "component_id")
    return digest.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
        .alias("component_id"))


def drop_near_copies(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of linked texts, with all its columns.

    Rows are told apart by a hash of ``doc_id`` and ``text``, so repeated or missing ids do no harm; of rows
    equal in both, one stays. Texts without words are never copies of each other. Only rows that may have a copy
    are shuffled.
    """
    keyed = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    groups = jaccard_components(keyed.select(F.col("key").alias("doc_id"), "row.text"), shingle_words, percent)
    copied = materialize(groups.groupBy(F.col("doc_id").alias("key")).agg(F.count("*").alias("rows"), F.min("component_id").alias("first"))
                         .where("rows > 1 or key != first"))
    chosen = sieve(keyed, "key", copied).join(copied.where("key != first"), "key", "left_anti").dropDuplicates(["key"])
    return sieve(keyed, "key", copied, matching=False).unionByName(chosen).select("row.*")
