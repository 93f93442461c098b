"""Bloom filters of 64-bit hashes that Spark builds and that code inside tasks asks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits set for each hash, and bits that the filter has for each hash, at least.
_PROBES, _SPREAD = 4, 32
#: A filter has 2^28 bits at most, which are 32 MB in a task. If there are too many hashes for them, more others pass.
_FEWEST, _MOST = 16, 28
_STEP = (1 << _MOST) - 1


def hash_filter(rows: DataFrame, column: str) -> np.ndarray:
    """The filter of all hashes in an array column, as 64-bit words; the column is read twice."""
    hashes = rows.select(F.explode(column).alias("hash"))
    needed = hashes.agg(F.approx_count_distinct("hash")).first()[0] * _SPREAD
    size = min(_MOST, max(_FEWEST, needed.bit_length()))
    first, step = F.shiftrightunsigned("hash", 64 - size), F.col("hash").bitwiseAND(F.lit(_STEP)).bitwiseOR(F.lit(1))
    places = F.array(*[(first + i * step).bitwiseAND(F.lit((1 << size) - 1)) for i in range(_PROBES)])
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place").bitwiseAND(F.lit(63)).cast("int"))
    marked = hashes.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(1 << (size - 6), dtype=np.uint64)
    words[marked.column("word").to_numpy()] = marked.column("bits").to_numpy().view(np.uint64)
    return words


def may_have(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may be in the filter; those that are in it always are among them."""
    last = 64 * len(words) - 1
    flat = hashes.ravel()

    def marked(place: np.ndarray) -> np.ndarray:
        place &= np.uint64(last)
        return np.flatnonzero(words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))

    place = flat >> np.uint64(64 - last.bit_length())
    left = marked(place)
    place, step = place[left], flat[left] & np.uint64(_STEP) | np.uint64(1)
    for _ in range(1, _PROBES):
        place = place + step
        hits = marked(place)
        left, place, step = left[hits], place[hits], step[hits]
    found = np.zeros(len(flat), dtype=bool)
    found[left] = True
    return found.reshape(hashes.shape)
