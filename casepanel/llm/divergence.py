"""How far the sources of a language differ in their words.

A term's share in a source is compared with its share in another source, or in the language as a whole:

    p = 1 + floor(10^9 * (count + 1) / (number of words + number of terms))
    divergence of p from q = floor((p - q)^2 / q), summed over all terms for two sources

All pairs of sources over all terms would take (sources^2 * terms) steps. Most terms are missing in most
sources, where p is the source's floor, and rare terms have the same few counts in the same sources. So the sum
starts from the floors of both sources, each source's counts add what they change beside the other's floor,
and terms that both sources have add a correction for the pair. The corrections come from a tree of term rows:
a term's sources, in order and each with its count, are a path, and terms with the same path up to a
source share the nodes up to there. A node and each of its ancestors are a pair of sources, corrected
once for all terms that pass through the node.

Everything is exact in 64-bit integers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepanel.llm.tables import saved
from casepanel.llm.words import small_batches

_TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Shares are in billionths; the product of these steps.
_STEPS = (32_000, 31_250)
#: A term counts if so many documents of its language have it.
LEAST_DOCUMENTS = 3
#: Most distinct terms that a task gathers before it hands them over.
_GATHERED = 800_000
#: Most pairs of nodes whose corrections are worked out at once.
_AT_ONCE = 1 << 20


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up as far as memory allows.

    A group's row for the empty term tells that the group exists.
    """
    counts: dict[tuple[str, str], dict[bytes, list[int]]] = {}
    gathered = 0

    def hand_over() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            n = len(terms)
            numbers = np.array(list(terms.values()), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n), pa.array([source] * n), pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(numbers[:, 0]), pa.array(numbers[:, 1])],
                ["lang", "source", "term", "n", "docs"],
            )
        counts.clear()

    for batch in small_batches(batches):
        rows = zip(*(batch.column(name).fill_null("").to_pylist() for name in ("lang", "source", "text")), strict=True)
        for lang, source, text in rows:
            group = counts.setdefault((lang, source), {b"": [0, 0]})
            before = len(group)
            own: dict[bytes, int] = {}
            for term in _TERM.findall(text.encode().lower()):
                own[term] = own.get(term, 0) + 1
            for term, n in own.items():
                total = group.get(term)
                if total is None:
                    group[term] = [n, 1]
                else:
                    total[0] += n
                    total[1] += 1
            gathered += len(group) - before
            if gathered > _GATHERED:
                yield from hand_over()
                gathered = 0
    yield from hand_over()


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that have the term).

    Terms are runs of letters and of characters outside ASCII, A-Z taken as a-z. Every (lang, source) also
    has a row for the empty term, with n and docs 0.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(_count, "lang string, source string, term string, n bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, words: Column, terms: Column) -> Column:
    """A term's share in billionths, from 1 up.

    Divided in two steps, so that a language can have 10^14 words before a product exceeds 64 bits, which is
    an error.
    """
    size = words + terms
    first = (n + 1) * _STEPS[0]
    return _div(first, size) * _STEPS[1] + _div(first % size * _STEPS[1], size) + 1


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _apart(p: Column, q: Column) -> Column:
    """How far p diverges from q."""
    return _div((p - q) * (p - q), q)


def _apart_np(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _nodes(path: np.ndarray, bounds: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of the tree that sorted paths make: the place of each in ``path``, its depth from 0, and how
    many terms pass through it.

    ``path`` has the entries of all paths, row after row. A node is new where a row leaves the one
    before, and lasts until a row leaves it.
    """
    lengths = np.diff(bounds)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    depth = np.arange(len(path)) - bounds[rows]
    above = np.where((rows > 0) & (depth < lengths[rows - 1]), bounds[rows - 1] + depth, -1)
    differs = (above < 0) | (path[above] != path)
    first = np.minimum.reduceat(np.where(differs, depth, np.repeat(lengths, lengths)), bounds[:-1])
    new = depth >= first[rows]
    passing = np.concatenate([[0], np.cumsum(times)])
    at, through = np.flatnonzero(new), np.empty(int(new.sum()), dtype=np.int64)
    for d in range(int(lengths.max())):
        here = np.flatnonzero(depth[at] == d)
        leaves = np.flatnonzero(first <= d)
        ends = np.append(leaves, len(lengths))[np.searchsorted(leaves, rows[at[here]], side="right")]
        through[here] = passing[ends] - passing[rows[at[here]]]
    return at, depth[at], through


def _correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections of source pairs from sorted term rows; a batch's rows make a tree for each language."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        cuts = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
        for start, stop in zip(cuts, cuts[1:]):
            if start < stop:
                yield from _correct_tree(langs[start], batch.slice(start, stop - start))


def _correct_tree(lang: str, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    entries = rows.column("path").flatten()
    bounds = np.concatenate([[0], np.cumsum(rows.column("path").value_lengths().to_numpy())])
    names = entries.field("source").dictionary_encode()
    source = names.indices.to_numpy().astype(np.int64)
    p, least = (entries.field(name).to_numpy() for name in ("p", "least"))
    # A share is at most a billion and one, so it and the source's number fit in one value.
    at, depth, through = _nodes((source << 31) | p, bounds, rows.column("terms").to_numpy())
    at, depth, through = at[depth > 0], depth[depth > 0], through[depth > 0]
    size = len(names.dictionary)
    ends = np.cumsum(depth)
    start = 0
    while start < len(at):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _AT_ONCE, side="right")))
        own = slice(start, stop)
        node = np.repeat(at[own], depth[own])
        step = np.arange(len(node)) - np.repeat(np.cumsum(depth[own]) - depth[own], depth[own])
        up = node - 1 - step
        times = np.repeat(through[own], depth[own])
        pairs, place = np.unique(source[node] * size + source[up], return_inverse=True)
        for here, there, key in ((node, up, (pairs // size, pairs % size)), (up, node, (pairs % size, pairs // size))):
            change = _apart_np(p[here], p[there]) - _apart_np(p[here], least[there]) - _apart_np(least[here], p[there]) + _apart_np(least[here], least[there])
            value = np.zeros(len(pairs), dtype=np.int64)
            np.add.at(value, place, times * change)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(pairs)), names.dictionary.take(pa.array(key[0])), names.dictionary.take(pa.array(key[1])), pa.array(value)],
                ["lang", "source", "item", "value"],
            )
        start = stop


def _pair_values(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value for all pairs of sources of a language."""
    others = groups.select("lang", F.col("source").alias("item"), F.col("least").alias("other"))
    pairs = groups.join(others, "lang").where(F.col("source") != F.col("item"))
    floors = pairs.select("lang", "source", "item", (F.col("terms") * F.coalesce(_apart(F.col("least"), F.col("other")), F.lit(0))).alias("value"))
    # What a source's counts change while the other source has its floor: once for each distinct share.
    alike = shares.groupBy("lang", "source", "p", "least").agg(F.count("*").alias("times"))
    beside = alike.join(others, "lang").where(F.col("source") != F.col("item"))
    p, least, other, times = F.col("p"), F.col("least"), F.col("other"), F.col("times")
    to = beside.groupBy("lang", "source", "item").agg(F.sum(times * (_apart(p, other) - _apart(least, other))).alias("value"))
    back = beside.groupBy("lang", F.col("item").alias("source"), F.col("source").alias("item")).agg(F.sum(times * (_apart(other, p) - _apart(other, least))).alias("value"))
    # Term rows that are equal become one before they are dealt out in their order.
    paths = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "least"))).alias("path")).where(F.size("path") > 1)
    rows = saved(paths.groupBy("lang", "path").agg(F.count("*").alias("terms")), "term-rows")
    both = rows.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").mapInArrow(_correct, "lang string, source string, item string, value bigint")
    return floors.unionByName(to).unionByName(back).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
    least_documents: int = LEAST_DOCUMENTS, top_terms: int = 200,
) -> DataFrame:
    """How each source of a language diverges from every other one, and by which terms from the language.

    Columns: lang, source, part, item, value, rank. Part ``pair`` has a row for each other source of the language
    (item). Part ``term`` has the ``top_terms`` terms that the source uses more than the language does. Ranks
    go by value from the largest, then by item.

    A null text, language or source counts as an empty one, repeated rows count each time, and a source
    without terms is compared like any other. Terms in fewer than ``least_documents`` documents of a language are
    left out; where none is left, all values are 0. An empty table has no rows.
    """
    counts = saved(term_counts(docs, lang_col, source_col, text_col), "term-counts")
    kept = saved(
        counts.where(F.col("term") != "")
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= least_documents),
        "terms",
    )
    used = kept.select("lang", "term", "lang_n", F.inline("sources"))
    whole = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_words"))
    groups = (
        counts.where(F.col("term") == "").select("lang", "source")
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
        .join(whole, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("words", "terms", "lang_words")])
    )
    size = F.col("words") + F.col("terms")
    groups = saved(groups.withColumn("least", F.when(size > 0, _share(F.lit(0), F.col("words"), F.col("terms")))), "sources")
    shares = used.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("words"), F.col("terms")))
    pairs = _pair_values(groups, shares)
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
    q = _share(F.col("lang_n"), F.col("lang_words"), F.col("terms"))
    typical = (
        shares.withColumn("q", q).where(F.col("p") > F.col("q"))
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart(F.col("p"), F.col("q")).alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
        .where(F.col("rank") <= top_terms)
    )
    return ranked.unionByName(typical)
