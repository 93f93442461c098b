"""Language identification by rank-order profiles.

A language's profile is its most frequent n-grams of one to three letters, in order. A document is
compared with every profile: each of its own frequent n-grams adds how far it is out of place, and
the profile with the smallest sum names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casepanel.llm.words import small_batches

#: N-grams of a profile, of a language as of a document.
PROFILE = 400
#: What a text without letters is called.
UNKNOWN = "und"
_BITS = np.uint64(21)


def _letter_table() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """The letters of a text and the two- and three-letter runs of its words, each word between
    two marks, as numbers."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    codes = np.concatenate([[np.uint64(0)], np.where(letters[codes], codes, np.uint64(0)), [np.uint64(0)]])
    # Of several marks in a row one is enough.
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    pairs = (codes[:-1] << _BITS) | codes[1:]
    triples = (pairs[:-1] << _BITS) | codes[2:]
    middle = codes[1:-1] != 0
    # The highest bits tell how long a run is.
    return np.concatenate([codes[codes != 0], pairs | np.uint64(1 << 42), triples[middle] | np.uint64(1 << 63)])


def _ranked(grams: np.ndarray, most: int) -> np.ndarray:
    """The most frequent values, in order; equally frequent ones in the order of the profiles, which Spark
    sorts as signed numbers."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.lexsort((values.view(np.int64), -counts))[:most]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams by language, counted within each batch."""
    letters = _letter_table()
    for batch in small_batches(batches):
        by_language: dict[str, list[np.ndarray]] = {}
        for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            by_language.setdefault(language, []).append(ngrams(text or "", letters))
        for language, parts in by_language.items():
            values, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"]
            )


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The profile of every language, from all documents that name theirs.

    Only the profiles themselves come to the driver, ``PROFILE`` numbers for each language.
    """
    counted = (
        docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .where("lang is not null")
        .mapInArrow(_count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {language: np.array(grams, dtype=np.int64).view(np.uint64) for language, grams in profiles.items()}


def _predict(batches: Iterator[pa.RecordBatch], profiles: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    letters = _letter_table()
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[name] for name in names])) if names else np.zeros(0, np.uint64)
    ranks = np.full((len(names), len(known) + 1), -1)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))
    for batch in small_batches(batches):
        languages, scores = [], []
        for text in batch.column("text").to_pylist():
            own = _ranked(ngrams(text or "", letters), PROFILE) if text else known[:0]
            if not names or not len(own):
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            theirs = np.where(known[at] == own, ranks[:, at], -1)
            apart = np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(own)))).mean(axis=1) / PROFILE
            best = int(np.argmin(apart))
            languages.append(names[best])
            scores.append(float(1 - apart[best]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, lang_pred and score of every document, from its whole text.

    The score is 1 if the document's n-grams have just the profile's order, and 0 if it shares none.
    A null text and one without letters are ``und`` with score 0. Equally close languages are
    decided by name.
    """
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_predict, profiles=profiles), "id bigint, lang_pred string, score double"
    )
