"""What each filter of a corpus removes, alone, beside the others and in every order.

Filters overlap, so what one removes depends on those that ran before it. Running every order would read the
corpus many times. Instead each filter keeps the sorted list of the ids that fail it, and

    removed by a filter after others = ids in its list that are in none of theirs
    left after some filters          = all ids - ids in the union of their lists

The lists are cut into ranges of ids. Within a range the union of some filters' lists is the union of one fewer,
merged with one more list, and every list is merged by leaping to each id's place in the union. The ranges
don't share ids, so the sizes found in them add up. n filters have 2^n unions, however many orders there are.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casepanel.llm.tables import saved
from casepanel.llm.words import small_batches, text_bytes

#: What the five text filters object to.
FILTERS = {"A": "few words", "B": "repeated words", "C": "capitals", "D": "symbols", "E": "copy of an earlier document"}
_CAPITALS = np.zeros(256, dtype=bool)
_CAPITALS[0x41:0x5B] = True
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#$%&*|")] = True
_CONTINUED = np.zeros(256, dtype=bool)
_CONTINUED[0x80:0xC0] = True
#: Parts whose sizes a task adds up before it hands them over.
_MOST_PARTS = 50_000


def _sums(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        data, offsets = text_bytes(batch.column("text"))
        whole = data.tobytes()
        words = [whole[i:j].split() for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        n = np.array([len(own) for own in words], dtype=np.int64)
        distinct = np.array([len(set(own)) for own in words], dtype=np.int64)
        points = np.diff(offsets) - _sums(_CONTINUED[data], offsets)
        fails = [n < 200, 100 * distinct < 50 * n, 100 * _sums(_CAPITALS[data], offsets) > 2 * points, _sums(_SYMBOLS[data], offsets) > 0]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), batch.column("hash"), *map(pa.array, fails)], ["id", "part", "hash", *"ABCD"])


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """id, part and, for each of :data:`FILTERS`, whether the row's whole text fails it.

    A fails with under 200 words; B if fewer than half of the words are distinct; C if over 2 % of the
    characters are A to Z; D with any of ``#$%&*|``; E if a row with a smaller id has the same text, whatever
    other filters say of that row. Null texts and parts are empty ones. A row without an id is no copy, and
    others are no copies of it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("hash"), text.alias("text")
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, part string, hash binary, A boolean, B boolean, C boolean, D boolean"
    judged = saved(rows.mapInArrow(_judge, schema), "judged")
    # Joined by id as well as by text: copies of one text, however many, are dealt out evenly.
    first = judged.where(F.col("id").isNotNull()).groupBy("hash").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return judged.join(first, ["id", "hash"], "left").select("id", "part", *"ABCD", (F.col("id").isNotNull() & F.col("first").isNull()).alias("E"))


def _places(ids: np.ndarray, union: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each id belongs in a sorted union, and whether it is missing there.

    Both are sorted, so each search goes on from the place of the id before.
    """
    at = np.searchsorted(union, ids)
    missing = np.ones(len(ids), dtype=bool)
    inside = at < len(union)
    missing[inside] = union[at[inside]] != ids[inside]
    return at, missing


def _union_sizes(lists: list[np.ndarray], marks: list[np.ndarray]) -> np.ndarray:
    """For every set of lists, as bits, the size of their union, then how much of it is in each of ``marks``."""
    unions = [np.zeros(0, dtype=np.int64)]
    sizes = np.zeros((1 << len(lists), 1 + len(marks)), dtype=np.int64)
    for chosen in range(1, 1 << len(lists)):
        last = chosen.bit_length() - 1
        rest = chosen ^ (1 << last)
        at, missing = _places(lists[last], unions[rest])
        new = lists[last][missing]
        unions.append(np.insert(unions[rest], at[missing], new))
        sizes[chosen] = sizes[rest] + [len(new), *(len(mark) - int(_places(mark, new)[1].sum()) for mark in marks)]
    return sizes


def _merge(batches: Iterator[pa.RecordBatch], filters: Sequence[str], marks: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Union sizes of the parts of a task's rows, whose batches are ranges of ids in order.

    An id stands for its row, so rows with the same id or without one count by themselves.
    """
    totals: dict[str, np.ndarray] = {}

    def hand_over() -> Iterator[pa.RecordBatch]:
        for part, sizes in totals.items():
            names = [pa.array([part] * len(sizes)), pa.array(range(len(sizes)), pa.int32())]
            yield pa.RecordBatch.from_arrays([*names, *map(pa.array, sizes.T.copy())], ["part", "chosen", "total", "removed", *marks])
        totals.clear()

    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        part = parts.indices.to_numpy()
        by_part = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[by_part], range(len(parts.dictionary) + 1))
        columns = {name: batch.column(name).to_numpy(zero_copy_only=False)[by_part] for name in (*filters, *marks)}
        for name, start, stop in zip(parts.dictionary.to_pylist(), cuts, cuts[1:]):
            lists, marked = ([np.flatnonzero(columns[c][start:stop]) for c in names] for names in (filters, marks))
            sizes = np.insert(_union_sizes(lists, marked), 0, stop - start, axis=1)
            totals[name] = totals[name] + sizes if name in totals else sizes
        if len(totals) > _MOST_PARTS:
            yield from hand_over()
    yield from hand_over()


def union_sizes(judged: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """How many rows each set of filters removes from each part.

    ``judged`` has id, part and a boolean column for each filter and mark. Columns: part, chosen (the set of
    filters; bit i stands for the i-th), total (rows of the part), removed (rows that fail any of the chosen), and
    for each mark how many of the removed have it. A null in a filter or mark counts as false.
    """
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in (*filters, *marks)]
    rows = saved(judged.select("id", F.coalesce("part", F.lit("")).alias("part"), *flags), "failing")
    sizes = ", ".join(f"{name} bigint" for name in ("total", "removed", *marks))
    merged = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(partial(_merge, filters=filters, marks=marks), f"part string, chosen int, {sizes}")
    return merged.groupBy("part", "chosen").agg(*[F.sum(c).alias(c) for c in ("total", "removed", *marks)])


def audit_orders(judged: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """What every filter does in every order, for each part.

    ``judged`` is as for :func:`union_sizes`. One row per part, filter_order (the names in a row) and step, zeros
    included. Counts of rows: kept (after the step), removed (by it), redundant (that fail its filter, but
    were removed earlier), unique_fails (that fail its filter alone), a ``<mark>_lost`` for each mark (removed
    by the step and marked), shapley (removed by its filter, summed over all orders). An empty table has none.
    """
    every = range(len(filters))
    whole = (1 << len(filters)) - 1
    counted = ("total", "removed", *marks)
    sizes = union_sizes(judged, filters, marks).groupBy("part").agg(F.array_sort(F.collect_list(F.struct("chosen", *counted))).alias("sizes"))
    steps = [
        {"filter_order": "".join(filters[i] for i in order), "step": k + 1, "own": 1 << order[k], "before": sum(1 << i for i in order[:k])}
        for order in permutations(every) for k in every
    ]
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, before: int>>")
    own, before = F.col("own"), F.col("before")

    def size(name: str, chosen: Column) -> Column:
        return F.get("sizes", chosen)[name]

    def added(name: str, before: Column) -> Column:
        """What the step's filter removes after others."""
        return size(name, before.bitwiseOR(own)) - size(name, before)

    # A filter comes after just these others in so many orders.
    orders = F.array(*[F.lit(factorial(n) * factorial(len(filters) - 1 - n)) for n in every])
    shapley = F.aggregate(
        F.filter(F.sequence(F.lit(0), F.lit(whole)), lambda others: others.bitwiseAND(own) == 0),
        F.lit(0).cast("bigint"), lambda total, others: total + F.get(orders, F.bit_count(others)) * added("removed", others),
    )
    return sizes.select("part", "sizes", F.inline(table)).select(
        "part", "filter_order", "step",
        (size("total", before) - size("removed", before.bitwiseOR(own))).alias("kept"),
        added("removed", before).alias("removed"),
        (size("removed", own) - added("removed", before)).alias("redundant"),
        added("removed", F.lit(whole) - own).alias("unique_fails"),
        *[added(mark, before).alias(f"{mark}_lost") for mark in marks],
        shapley.alias("shapley"),
    )
