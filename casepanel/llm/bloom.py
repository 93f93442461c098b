"""A blocked Bloom filter made of DataFrame operations.

Each key belongs to one block of four 64-bit lanes and sets one bit in every lane. The filter is a
table of its occupied blocks, which are as many as the keys need. It is broadcast up to a fixed number of
blocks; a larger one is joined by block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys for each block, at most; fewer than one in a hundred other keys pass then.
_KEYS = 16
#: Most blocks of a filter that is broadcast: so many rows of 36 bytes.
MOST_BROADCAST = 1 << 20
_LANES = 4


@dataclass(frozen=True)
class Filter:
    """The occupied ones of so many blocks."""

    blocks: int
    table: DataFrame


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> list[Column]:
    """One bit for each lane, from six bits each of a second hash."""
    spread = F.xxhash64(key, F.lit("lane"))
    return [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        for i in range(_LANES)
    ]


def build(keys: DataFrame, key: Column) -> Filter:
    """The filter of all non-null values of ``key`` in ``keys``, which is read twice: the values are counted first."""
    blocks = 1 << (keys.agg(F.approx_count_distinct(key)).first()[0] // _KEYS).bit_length()
    marked = keys.where(key.isNotNull()).select(
        _block(key, blocks).alias("__block"), *[bit.alias(f"__lane{i}") for i, bit in enumerate(_bits(key))]
    )
    return Filter(blocks, marked.groupBy("__block").agg(*[F.bit_or(f"__lane{i}").alias(f"__lane{i}") for i in range(_LANES)]))


def possible(df: DataFrame, key: Column, filter_: Filter) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be in the filter; a key that is in it always passes."""
    probe = df.withColumn("__at", _block(key, filter_.blocks))
    table = F.broadcast(filter_.table) if filter_.blocks <= MOST_BROADCAST else filter_.table
    hit = F.lit(True)
    for i, bit in enumerate(_bits(key)):
        hit = hit & (F.col(f"__lane{i}").bitwiseAND(bit) != 0)
    return (
        probe.join(table, F.col("__at") == F.col("__block"))
        .where(hit)
        .drop("__at", "__block", *[f"__lane{i}" for i in range(_LANES)])
    )
