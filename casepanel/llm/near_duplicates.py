"""Near-duplicate documents by MinHash.

A document is the set of its word shingles. Many universal hash functions each keep the smallest
value over the set; two documents agree in a minimum as often as their sets overlap. Bands of
minima send similar documents to a common bucket, agreement over the whole signature picks the
pairs worth a look, and the full sets confirm them.

A group of a million near copies has far too many pairs. So documents with equal sets are one from
the start; in every bucket the others are first compared with its most central document only, and
most are connected by that. The rest of a bucket is compared in blocks with what it is not yet
connected to, and one link to each other component is written: no component is lost, and no list of
pairs grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.llm import bloom
from casepanel.llm.components import connected_components
from casepanel.llm.tables import saved
from casepanel.llm.words import hash_words, mix, runs, small_batches

#: Two documents of similarity 0.8 share no band of these once in 12,000 times.
BANDS, ROWS = 40, 7
MINIMA = BANDS * ROWS
#: Four standard deviations below 0.8, as the signature estimates it.
_ESTIMATE = 0.705
#: About so many shingles, and documents, are in a block.
_SHINGLES, _MEMBERS = 100_000, 1_000
_FACTORS = np.random.default_rng(20).integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.random.default_rng(21).integers(0, 1 << 63, MINIMA, dtype=np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; all its words are one shingle if there are fewer."""
    words = hash_words(texts)
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        yield np.unique(runs(words.hashes[start:end], min(size, end - start))) if end > start else np.zeros(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function ``factor * x + shift`` over a non-empty set."""
    out = np.empty(MINIMA, dtype=np.uint64)
    step = max(1, (1 << 17) // len(shingles))
    for i in range(0, MINIMA, step):
        out[i : i + step] = (shingles * _FACTORS[i : i + step, None] + _SHIFTS[i : i + step, None]).min(axis=1)
    return out


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    seeds = np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in small_batches(batches):
        rows = []
        for shingles in shingle_sets(batch.column("text"), size):
            if not len(shingles):
                rows.append((0, 0, 0, None, None))
                continue
            least = minima(shingles)
            bands = seeds
            for values in least.reshape(BANDS, ROWS).T:
                bands = mix(bands ^ values)
            equal = [int(mix(shingles ^ np.uint64(seed)).sum().view(np.int64)) for seed in (1, 2)]
            rows.append((len(shingles), *equal, mix(least).astype(np.uint8).tobytes(), bands.view(np.int64)))
        columns = list(zip(*rows, strict=True))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
            ["id", "n_shingles", "equal_1", "equal_2", "signature", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), size)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _agreement(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The similarity of a document to others, as their signatures estimate it."""
    return (others == one).mean(axis=1)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose signatures agree enough."""
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, MINIMA) for c in ("sign_a", "sign_b"))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(_agreement(one, other) >= _ESTIMATE))


@dataclass
class Block:
    """Some documents of a bucket."""

    ids: np.ndarray
    roots: np.ndarray
    signatures: np.ndarray
    bands: np.ndarray
    sets: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.ListScalar) -> Block:
        ids, roots, signatures, bands, sets = rows.values.flatten()
        return cls(
            ids.to_numpy(), roots.to_numpy(), np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, MINIMA),
            np.stack([band.values.to_numpy() for band in bands]), [s.values.to_numpy() for s in sets],
        )


def _connections(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """For each document of a row's first block, one similar document of every other component in the
    second block, if there is one.

    Two documents may share many buckets; they are compared in the first of these only.
    """
    for batch in batches:
        found = []
        for bucket, left, right in zip(batch.column("bucket").to_pylist(), batch.column("these"), batch.column("those"), strict=True):
            these, those = Block.of(left), Block.of(right)
            for i, own in enumerate(these.sets):
                shared = those.bands == these.bands[i]
                first = those.bands[np.arange(len(those.ids)), shared.argmax(axis=1)] == bucket
                near = np.flatnonzero(first & (those.roots != these.roots[i]))
                estimate = _agreement(these.signatures[i], those.signatures[near])
                connected = set()
                for j in near[np.argsort(-estimate)][: np.count_nonzero(estimate >= _ESTIMATE)]:
                    if those.roots[j] not in connected:
                        common = len(np.intersect1d(own, those.sets[j], assume_unique=True))
                        if 100 * common >= percent * (len(own) + len(those.sets[j]) - common):
                            connected.add(those.roots[j])
                            found.append((these.ids[i], those.ids[j]))
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _some_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """id and shingles of the documents in ``ids``, and of a few others.

    Only documents that may be among them pass the filter, so few sets are built and sent.
    """
    involved = bloom.possible(docs, F.col("id"), bloom.build(ids, F.col("id")))
    return involved.mapInArrow(partial(_sets, size=size), "id bigint, shingles array<bigint>")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    pairs = saved(pairs, "pairs")
    sets = saved(_some_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), size), "sets")
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
        .where(100 * F.col("common") >= percent * (F.size("set_a") + F.size("set_b") - F.col("common")))
        .select("a", "b")
    )


def _blocks(members: DataFrame, name: str) -> DataFrame:
    """The members of each bucket in blocks of about equal size."""
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    fields = F.struct("id", "root", "signature", "bands", "shingles")
    return members.groupBy("bucket", block.alias("block")).agg(F.collect_list(fields).alias(name)).drop("block")


def _links(distinct: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Enough links between the ids of ``distinct`` to connect all that are connected.

    What is found out about each bucket is written before the bucket's members are joined to it, so that Spark can
    split a bucket that many documents share.
    """
    rows = distinct.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles")).where("members > 1")
    members = saved(rows.drop("n_shingles").join(saved(shared, "shared"), "bucket"), "buckets")

    # The most central document is the one that shares the largest buckets.
    central = members.groupBy("id").agg((-F.sum("members")).alias("rank"))
    hubs = members.join(central, "id").groupBy("bucket").agg(F.min(F.struct("rank", "id"))["id"].alias("b"))
    spokes = members.join(saved(hubs, "hubs"), "bucket").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    signed = lambda name: distinct.select(F.col("id").alias(name), F.col("signature").alias(f"sign_{name}"))
    near = spokes.join(signed("a"), "a").join(signed("b"), "b").mapInArrow(_alike, "a bigint, b bigint")
    first = saved(_confirmed(near, docs, size, percent), "links")

    # Buckets that are still in several parts: what is outside the largest part against the bucket.
    roots = connected_components(first).select(F.col("node").alias("id"), F.col("component").alias("root"))
    placed = members.where("members > 2").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    parts = placed.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.count("*").alias("parts"), F.max_by("root", F.struct("n", "root")).alias("largest")
    )
    divided = saved(
        placed.join(saved(parts.where("parts > 1"), "parts"), "bucket").select(
            "id", "bucket", "root", "largest", F.ceil(F.greatest(F.col("shingles") / _SHINGLES, F.col("members") / _MEMBERS)).alias("blocks")
        ),
        "divided",
    )
    known = _some_sets(docs, divided.select("id"), size).join(distinct.select("id", "signature", "bands"), "id")
    whole = saved(divided.join(known, "id"), "divided-sets")
    rest = (
        _blocks(whole.where("root != largest"), "these")
        .join(_blocks(whole, "those"), "bucket")
        .select("bucket", "these", "those")
        .mapInArrow(partial(_connections, percent=percent), "a bigint, b bigint")
    )
    return first.unionByName(rest)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """id, n_shingles, component and kept of every document.

    Two documents are linked if their sets of ``shingle``-word shingles have at least ``percent``
    percent of their union in common, A-Z taken as a-z. A component's id is the smallest id in it, and
    that document is kept. Documents without words are linked with nothing. Ids are integers; rows that
    share one belong together, and rows without one are left out.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketched = saved(
        docs.mapInArrow(
            partial(_sketch, size=shingle),
            "id bigint, n_shingles bigint, equal_1 bigint, equal_2 bigint, signature binary, bands array<bigint>",
        ),
        "sketches",
    )
    equal = ["n_shingles", "equal_1", "equal_2"]
    first = F.min(F.struct("id", "signature", "bands"))
    classes = saved(sketched.where("n_shingles > 0").groupBy(*equal).agg(first.alias("first")).select(*equal, "first.*"), "classes")
    roots = connected_components(_links(classes, docs, shingle, percent))
    named = classes.join(roots, classes["id"] == roots["node"], "left").select(*equal, F.coalesce("component", "id").alias("component"))
    return (
        sketched.select("id", *equal)
        .join(named, equal, "left")
        .withColumn("component", F.coalesce("component", "id"))
        .select("id", "n_shingles", "component", (F.col("id") == F.col("component")).alias("kept"))
    )
