"""Passages that repeat across documents, by sliding spans of sentences.

The shortest runs of consecutive sentences that are long enough to mean something are hashed: for each
sentence the one that begins with it and the one that ends with it, which together cover every longer run
from end to end. Where a hash occurs more than once in the corpus, its first place stays, and the
sentences under all others go.

A passage can also be a single sentence, or begin and end inside long ones. A sentence that has enough words
for a span is therefore divided, at places that depend only on the words around them and so are the same
in every copy. In scripts without spaces every character is a word, which weighs less.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.llm import bloom
from casepanel.llm.tables import saved
from casepanel.llm.words import SPACED, Words, hash_pieces, hash_words, mix, small_batches, text_bytes

#: A span has so many sentences and words at least.
SENTENCES, WORDS = 2, 20
#: What a word weighs, and a character of a script without spaces: about two of Chinese or Japanese make a
#: word, and four of Thai, Lao, Burmese or Khmer.
_WORD, _HAN, _THAI = 4, 2, 1
#: These scripts' first and last code points.
_UNSPACED = (
    (0x0E00, 0x0EFF, _THAI), (0x1000, 0x109F, _THAI), (0x1780, 0x17FF, _THAI), (0x3000, 0x30FF, _HAN), (0x3400, 0x4DBF, _HAN),
    (0x4E00, 0x9FFF, _HAN), (0xF900, 0xFAFF, _HAN), (0xFF01, 0xFF9F, _HAN), (0x20000, 0x3FFFF, _HAN),
)
_STOPS = np.array([ord(c) for c in "。！？．｡။។"])
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place in the bytes, code point and weight of every character of a script without spaces."""
    places = np.flatnonzero(data >= 0xE0)  # They have three bytes or four.
    b = [data[np.minimum(places + i, len(data) - 1)].astype(np.int64) & 0x3F for i in range(4)]
    three = (b[0] & 0x0F) << 12 | b[1] << 6 | b[2]
    points = np.where(data[places] < 0xF0, three, (b[0] & 0x07) << 18 | b[1] << 12 | b[2] << 6 | b[3])
    weights = np.zeros(len(places), dtype=np.int64)
    for first, last, weight in _UNSPACED:
        weights[(points >= first) & (points <= last)] = weight
    found = weights > 0
    return places[found], points[found], weights[found]


def _divisions(words: Words, bounds: np.ndarray, long: np.ndarray, window: int) -> np.ndarray:
    """Words at which long sentences are divided: the one with the least hash of every ``window`` in a row."""
    sizes = np.diff(bounds)
    inside = np.flatnonzero(np.repeat(long, sizes))
    if len(inside) < window:
        return inside[:0]
    sentence = np.repeat(np.arange(len(sizes)), sizes)[inside]
    least = np.lib.stride_tricks.sliding_window_view(words.hashes[inside], window).argmin(axis=1) + np.arange(len(inside) - window + 1)
    return inside[least[sentence[: len(least)] == sentence[window - 1 :]]]


def split_sentences(texts: pa.Array, sentences: int, least: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of all texts; the first word of every sentence, and the number of words at the end;
    and what all words before each of these weigh.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, with a full stop of a script without
    spaces, with the line, or with the text. The parts of a divided sentence count as sentences.
    """
    words = hash_words(texts, SPACED)
    if not len(words.starts):
        return words, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    data = words.data
    places, points, weights = _unspaced(data)
    weight = np.full(len(words.starts), _WORD)
    stops = np.zeros(0, dtype=np.int64)
    if len(places):
        within = words.ends[np.searchsorted(words.starts, places, side="right") - 1]
        after = places + np.where(data[places] < 0xF0, 3, 4)
        starts = np.unique(np.concatenate([words.starts, places, after[after < within]]))
        ends = np.minimum(np.append(starts[1:], len(data)), words.ends[np.searchsorted(words.starts, starts, side="right") - 1])
        words = Words(hash_pieces(data, starts, ends), np.searchsorted(starts, text_bytes(texts)[1]), starts, ends, data)
        single = np.searchsorted(starts, places)
        weight = np.full(len(starts), _WORD)
        weight[single] = weights
        stops = single[np.isin(points, _STOPS)] + 1
    last = data[words.ends[:-1] - 1]
    lines = np.flatnonzero(data == 0x0A)
    broken = np.searchsorted(lines, words.starts[1:]) > np.searchsorted(lines, words.ends[:-1])
    ends = np.flatnonzero(np.isin(last, np.frombuffer(b".!?", np.uint8)) | broken) + 1
    bounds = np.unique(np.concatenate([[0], ends, stops, words.bounds]))
    before = np.concatenate([[0], np.cumsum(weight)])
    long = np.diff(before[bounds]) >= least * _WORD
    bounds = np.union1d(bounds, _divisions(words, bounds, long, max(1, least // sentences)))
    return words, bounds, before[bounds]


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(count, base, dtype=np.uint64))])


def spans(texts: pa.Array, sentences: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """text, first sentence, sentence after the last, and hash of every span.

    A span is the fewest sentences that are enough, from each sentence on and up to each sentence.
    """
    words, bounds, before = split_sentences(texts, sentences, least)
    starts = bounds[:-1]
    text = np.searchsorted(words.bounds, starts, side="right") - 1
    first = np.searchsorted(bounds, words.bounds)
    number = np.arange(len(starts))
    after = np.maximum(number + sentences, np.searchsorted(before, before[:-1] + least * _WORD))
    since = np.minimum(number + 1 - sentences, np.searchsorted(before, before[1:] - least * _WORD, side="right") - 1)
    onward, back = after <= first[text + 1], since >= first[text]
    both = np.unique(np.concatenate([number[onward] << 32 | after[onward], since[back] << 32 | (number[back] + 1)]))
    number, after = both >> 32, both & 0xFFFFFFFF
    text = text[number]
    # Sums of word hashes times powers of a base, brought back to the same power.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hashes * _powers(_STEP, len(words.hashes))[:-1])])
    hashes = mix((sums[bounds[after]] - sums[bounds[number]]) * _powers(_BACK, len(words.hashes))[bounds[number]])
    return text, number - first[text], after - first[text], hashes


def _spans(batches: Iterator[pa.RecordBatch], sentences: int, least: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        text, start, end, hashes = spans(batch.column("text"), sentences, least)
        ids = batch.column("id").take(pa.array(text))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(hashes.view(np.int64))], ["id", "start", "end", "hash"]
        )


def repeated_spans(docs: DataFrame, sentences: int = SENTENCES, least: int = WORDS) -> DataFrame:
    """id, start and end (sentences), and first_id of every span of ``docs`` (id, text) that has an
    earlier place, in an earlier document or above in its own."""
    found = saved(
        docs.mapInArrow(partial(_spans, sentences=sentences, least=least), "id bigint, start int, end int, hash bigint"), "spans"
    )
    first = found.groupBy("hash").agg(F.min(F.struct("id", "start")).alias("first"), F.max(F.struct("id", "start")).alias("last"))
    # Written, so that both sides of the join are dealt anew and a passage that everyone copies can be split.
    repeated = saved(first.where("first != last").select("hash", "first"), "repeated-spans")
    return found.join(repeated, "hash").where(F.struct("id", "start") != F.col("first")).select("id", "start", "end", F.col("first.id").alias("first_id"))


def _cut(batches: Iterator[pa.RecordBatch], sentences: int, least: int) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated sentences and the white space after these."""
    for batch in small_batches(batches):
        words, bounds, _ = split_sentences(batch.column("text"), sentences, least)
        first = np.searchsorted(bounds, words.bounds)
        _, offsets = text_bytes(batch.column("text"))
        texts, removed = [], []
        for i, parts in enumerate(batch.column("parts").to_pylist()):
            covered = np.zeros(first[i + 1] - first[i], dtype=bool)
            for part in parts:
                covered[part["start"] : part["end"]] = True
            # Each sentence reaches up to the next one; the first also has what stands before it.
            edges = np.concatenate([words.starts[bounds[first[i] : first[i + 1]]], offsets[i + 1 : i + 2]])
            edges[0] = offsets[i]
            texts.append(b"".join(words.data[a:b].tobytes() for a, b, gone in zip(edges[:-1], edges[1:], covered, strict=True) if not gone).decode())
            removed.append(int(covered.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64()), batch.column("first_ids")],
            ["id", "text", "n_removed", "first_ids"],
        )


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: int = SENTENCES, least: int = WORDS) -> DataFrame:
    """id, text, n_removed and first_ids of every document that repeats a passage; the others stay
    as they are and have no row.

    The text is what is left without the repeated sentences, n_removed their number, and first_ids
    the documents that keep them. A sentence of ``least`` words or more is several. Documents count in the order of their integer ids, which are distinct;
    rows without an id are left out. A-Z are taken as a-z, and white space doesn't matter. What is shorter than
    ``sentences`` sentences or ``least`` words never counts as repeated.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    parts = saved(
        repeated_spans(docs, sentences, least).groupBy("id").agg(
            F.collect_set(F.struct("start", "end")).alias("parts"), F.array_sort(F.collect_set("first_id")).alias("first_ids")
        ),
        "repeated",
    )
    # Only documents that lose something send their text.
    return (
        bloom.possible(docs, F.col("id"), bloom.build(parts, F.col("id")))
        .join(parts, "id")
        .mapInArrow(partial(_cut, sentences=sentences, least=least), "id bigint, text string, n_removed bigint, first_ids array<bigint>")
    )
