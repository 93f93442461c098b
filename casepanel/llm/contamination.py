"""Benchmark items in training documents, found despite edits.

An item counts as leaked where a part of a document differs from it by few word edits. Comparing
every item with every place is out of the question, so each item-sized window is embedded: a random
walk (CGK) reads a word at each step and moves on or stays by a random bit that depends on the step
and the word. Two windows that differ by few edits fall back into step, and their walks agree in many places;
edit distance has become Hamming distance. Keys made of a few random places each then meet for some
key with high probability, and the exact distance decides.

A window within the allowed edits has a fixed least number of short word runs in common with its
item. Windows with fewer runs that any item of their length has can't match and are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.llm.hash_filters import hash_filter, may_have
from casepanel.llm.tables import saved
from casepanel.llm.words import PLAIN, hash_words, mix, runs, small_batches

#: Walks, keys of each, and places of a key: 96 chances with 3 places each.
WALKS, KEYS, PLACES = 12, 8, 3
#: Windows embedded at once.
_WINDOWS = 2048


def allowed_edits(length: int, percent: int) -> int:
    """Words that may be changed, added or missing in an item of so many words."""
    return length * percent // 100


@dataclass(frozen=True)
class Limits:
    """For items of one length: the edits, and which runs a window must share with some item."""

    length: int
    edits: int
    run: int
    least: int

    @classmethod
    def of(cls, length: int, percent: int) -> Limits:
        edits = allowed_edits(length, percent)
        # Each edit breaks ``run`` runs at most.
        run = next((q for q in (3, 2) if length - q + 1 > edits * q), 1)
        return cls(length, edits, run, max(1, length - run + 1 - edits * run))

    def starts(self, shared: np.ndarray) -> np.ndarray:
        """Where a window may start, given the sorted places of runs that an item of this length has.

        The part of a text that matches has ``length + edits`` words at most.
        """
        if len(shared) < self.least:
            return np.zeros(0, dtype=np.int64)
        reach = self.length + self.edits - self.run
        first, last = shared[: len(shared) - self.least + 1], shared[self.least - 1 :]
        close = last - first <= reach
        low, high = np.maximum(last[close] - reach, 0), first[close]
        low[1:] = np.maximum(low[1:], high[:-1] + 1)
        counts = np.maximum(high - low + 1, 0)
        return np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum()) if len(low) else low


def embed(windows: np.ndarray) -> np.ndarray:
    """The words that each random walk reads in each window, for twice the window's length.

    Windows are rows of word hashes. A walk has left most windows by then, and late steps agree less
    often than early ones.
    """
    count, length = windows.shape
    padded = np.concatenate([windows, np.zeros((count, 1), np.uint64)], axis=1)
    at, rows = np.zeros((count, WALKS), dtype=np.int64), np.arange(count)[:, None]
    read = np.empty((2 * length, count, WALKS), dtype=np.uint64)
    coins = mix(np.arange(2 * length * WALKS, dtype=np.uint64)).reshape(2 * length, WALKS)
    for step, coin in enumerate(coins):
        read[step] = padded[rows, at]
        move = mix(read[step] ^ coin) >> np.uint64(63)
        at = np.minimum(at + move.astype(np.int64), length)
    return read


def window_keys(windows: np.ndarray) -> np.ndarray:
    """All keys of each window: hashes of the words read at a few random steps of a walk."""
    count, length = windows.shape
    read = embed(windows)
    steps = np.random.default_rng(length).integers(0, 2 * length, (KEYS, PLACES, WALKS))
    keys = np.empty((count, KEYS, WALKS), dtype=np.uint64)
    for k, places in enumerate(steps):
        key = mix(np.arange(WALKS, dtype=np.uint64) + np.uint64((length * KEYS + k) * WALKS))
        for place in places:
            key = mix(key ^ read[place, :, np.arange(WALKS)].T) + place.astype(np.uint64)
        keys[:, k] = key
    return keys.reshape(count, -1)


def _of_length(grams: np.ndarray, length: int) -> np.ndarray:
    """Word runs told apart by the length of the item that they are in."""
    return mix(grams + np.uint64(length << 8))


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, keys and runs of every benchmark item that has words."""
    for batch in small_batches(batches):
        words = hash_words(batch.column("text"), PLAIN)
        lengths, items = np.diff(words.bounds), batch.column("item_id")
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            own = words.hashes[words.bounds[rows][:, None] + np.arange(length)]
            keys = window_keys(own)
            grams = [np.concatenate([runs(item, q) + np.uint64(q) for q in (1, 2, 3)]) for item in own]
            grams = [np.concatenate([g, _of_length(g, int(length))]).view(np.int64) for g in grams]
            lists = [pa.array(list(x), pa.list_(pa.int64())) for x in (own.view(np.int64), keys.view(np.int64), grams)]
            yield pa.RecordBatch.from_arrays(
                [items.take(pa.array(rows)), pa.array(lengths[rows]), *lists], ["item_id", "length", "item", "keys", "runs"]
            )


def _windows(
    batches: Iterator[pa.RecordBatch], limits: list[Limits], known_runs: np.ndarray, known_keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Windows that may hold an item, with the words around them and the keys some item may have."""
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("around", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])
    for batch in small_batches(batches):
        words = hash_words(batch.column("text"), PLAIN)
        ids = batch.column("id").to_numpy()
        shared = {}
        for q in {limit.run for limit in limits}:
            grams = runs(words.hashes, q) + np.uint64(q)
            places = np.flatnonzero(may_have(known_runs, grams))
            shared[q] = places, grams[places]
        rows = []
        for limit in limits:
            places, grams = shared[limit.run]
            starts = limit.starts(places[may_have(known_runs, _of_length(grams, limit.length))])
            owner = np.searchsorted(words.bounds, starts, side="right") - 1
            inside = starts + limit.length <= words.bounds[owner + 1] + limit.edits
            starts, owner = starts[inside], owner[inside]
            for i in range(0, len(starts), _WINDOWS):
                at, of = starts[i : i + _WINDOWS], owner[i : i + _WINDOWS]
                places = at[:, None] + np.arange(limit.length)
                ends = words.bounds[of + 1]
                texts = np.where(places < ends[:, None], words.hashes[np.minimum(places, len(words.hashes) - 1)], np.uint64(0))
                keys = window_keys(texts)
                hits = may_have(known_keys, keys)
                for row in np.flatnonzero(hits.any(axis=1)):
                    low = max(int(words.bounds[of[row]]), int(at[row]) - limit.edits)
                    high = min(int(ends[row]), int(at[row]) + limit.length + limit.edits)
                    rows.append((ids[of[row]], low - int(words.bounds[of[row]]), limit.length, words.hashes[low:high].view(np.int64), keys[row, hits[row]].view(np.int64)))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def closest(item: list[int], around: list[int]) -> tuple[int, int]:
    """The fewest word edits between an item and any part of a text, and where the part ends.

    Myers' bit vectors: each text word updates a whole column of the distance table at once.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best, end = edits, 0
    for at, word in enumerate(around, 1):
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        plus, minus = down | ~(across | up) & full, up & across
        edits += bool(plus & last) - bool(minus & last)
        plus, minus = plus << 1 & full, minus << 1 & full
        same |= down
        up, down = minus | ~(same | plus) & full, plus & same
        if edits < best:
            best, end = edits, at
    return best, end


def _exact(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            edits, end = closest(row["item"], row["around"])
            if edits <= allowed_edits(row["length"], percent):
                rows.append((row["id"], row["item_id"], row["start"] + end, edits))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "item_id", "end_word", "edits"])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", percent: int = 20
) -> DataFrame:
    """id, item_id, edits and end_word of every benchmark item that a document holds.

    Words are runs of letters, digits and characters outside ASCII, A-Z taken as a-z. An item of n words
    is held where a part of the document is at most ``percent`` percent of n word edits away;
    edits are the fewest, end_word is where that part ends, counted from 0. Items and documents without
    words have no matches, nor have documents without an id; repeated rows count once.
    """
    items = saved(
        benchmark.select(F.col(item_col).cast("bigint").alias("item_id"), F.col(item_text_col).alias("text")).mapInArrow(
            _items, "item_id bigint, length bigint, item array<bigint>, keys array<bigint>, runs array<bigint>"
        ),
        "items",
    )
    # One number for each length that items have.
    lengths = sorted(row["length"] for row in items.select("length").distinct().collect())
    windows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null").mapInArrow(
        partial(
            _windows, limits=[Limits.of(n, percent) for n in lengths],
            known_runs=hash_filter(items, "runs"), known_keys=hash_filter(items, "keys"),
        ),
        "id bigint, start bigint, length bigint, around array<bigint>, keys array<bigint>",
    )
    keyed = items.select("item_id", F.explode("keys").alias("key"))
    near = saved(windows, "windows")
    pairs = near.select("id", "start", "length", F.explode("keys").alias("key")).join(keyed, "key").select("id", "start", "length", "item_id").distinct()
    return (
        pairs.join(near.select("id", "start", "length", "around").dropDuplicates(["id", "start", "length"]), ["id", "start", "length"])
        .join(items.select("item_id", "item"), "item_id")
        .select("id", "item_id", "start", "length", "item", "around")
        .mapInArrow(partial(_exact, percent=percent), "id bigint, item_id bigint, end_word bigint, edits bigint")
        .groupBy("id", "item_id")
        .agg(F.min(F.struct("edits", "end_word")).alias("best"))
        .select("id", "item_id", "best.edits", "best.end_word")
    )
