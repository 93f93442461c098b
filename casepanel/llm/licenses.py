"""License texts in documents, by diagonal voting.

Every run of three words in a document that also stands in a license votes for the offset between the two
places, their diagonal. Words of a license that stand together give many votes on one diagonal; where a
copy has a word more or less, the votes go on at a diagonal close by. Diagonals close to each other are
therefore merged, and what lies close together on them is a span. The words of a span are then compared
with those of the license, so runs that are scattered over other text don't count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casepanel.llm.contamination import closest
from casepanel.llm.hash_filters import hash_filter, may_have
from casepanel.llm.tables import saved
from casepanel.llm.words import PLAIN, hash_words, runs, small_batches

GRAM = 3
#: Phrases that must stand word for word, with their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
#: Openings of common license notices, which may differ in some words.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("this work is licensed under a creative commons attribution international license", "cc-by"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)
#: Words that may be missing or added between two parts of a span.
SLACK = 3
#: Words without a vote that may lie between two parts of a span.
GAP = 10
#: The part of a span's words that must be those of the license.
LEAST_SHARE = 0.6
#: So many words of a license are enough; of a shorter one ``LEAST_SHARE`` of its words.
ENOUGH = 30


def common_notices(spark: SparkSession) -> DataFrame:
    """text and label of the openings of common license notices."""
    return spark.createDataFrame(NOTICES, "text string, label string")


def _license_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words = hash_words(batch.column("text"), PLAIN)
        own = [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
        lists = [pa.array([x.view(np.int64) for x in column], pa.list_(pa.int64())) for column in (own, [runs(x, GRAM) for x in own])]
        yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("exact"), *lists], ["label", "exact", "words", "grams"])


def templates(notices: DataFrame) -> DataFrame:
    """template (a number), label, exact, words and grams (hashes of words and of runs of words) of the phrases, which are
    exact, and of all notices that have ``GRAM`` words."""
    phrases = notices.sparkSession.createDataFrame(PHRASES, "text string, label string").withColumn("exact", F.lit(True))
    texts = phrases.unionByName(notices.select("text", "label", F.lit(False).alias("exact")))
    hashed = texts.mapInArrow(_license_words, "label string, exact boolean, words array<bigint>, grams array<bigint>")
    known = hashed.where((F.size("grams") > 0) & F.col("label").isNotNull()).distinct()
    return saved(known.select(F.monotonically_increasing_id().alias("template"), "*"), "licenses")


def _stretches(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and its parts where runs of words that some license has lie close together."""
    part = pa.struct([("start", pa.int64()), ("words", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())), ("grams", pa.list_(pa.int64()))])
    for batch in small_batches(batches):
        words = hash_words(batch.column("text"), PLAIN)
        grams = runs(words.hashes, GRAM)
        found = np.flatnonzero(may_have(known, grams))
        owner = np.searchsorted(words.bounds, found, side="right") - 1
        inside = found + GRAM <= words.bounds[owner + 1]
        found, owner = found[inside], owner[inside]
        parts: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        apart = np.flatnonzero((np.diff(found) > GAP + GRAM) | (np.diff(owner) > 0)) + 1
        for places in np.split(found, apart) if len(found) else []:
            doc = int(np.searchsorted(words.bounds, places[0], side="right")) - 1
            own = words.hashes[places[0] : places[-1] + GRAM]
            parts[doc].append({
                "start": int(places[0] - words.bounds[doc]), "words": own.view(np.int64), "places": places - places[0],
                "grams": grams[places].view(np.int64),
            })
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("id"), pa.array(np.diff(words.bounds)), pa.array(parts, pa.list_(part))], ["row", "id", "n_words", "parts"]
        )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each span that must be changed to have those of the license."""
    for batch in batches:
        pairs = zip(batch.column("theirs").to_pylist(), batch.column("own").to_pylist(), strict=True)
        edits = pa.array([closest(theirs, own)[0] for theirs, own in pairs], pa.int64())
        names = ["row", "label", "start", "end", "length", "size"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), edits], [*names, "edits"])


def license_spans(parts: DataFrame, known: DataFrame) -> DataFrame:
    """row, label, exact, start and end (words from 0), and score of every license found.

    ``parts`` has row, part, start, words, places and grams. A phrase counts where all its words stand together. Of a
    notice a span counts that has ``ENOUGH`` of its words, or ``LEAST_SHARE`` of a shorter one, wherever in it they
    stand; the score is the share of the span's words that are the license's.
    """
    grams = saved(known.select("template", "label", "exact", F.size("words").alias("length"), F.size("grams").alias("runs"), F.posexplode("grams").alias("at", "gram")), "license-runs")
    votes = (
        parts.select("row", "part", "start", F.explode(F.arrays_zip("places", "grams")).alias("hit"))
        .select("row", "part", "start", F.col("hit.places").alias("place"), F.col("hit.grams").alias("gram"))
        .join(grams, "gram")
        .withColumn("diagonal", F.col("place") - F.col("at"))
    )
    begin = F.col("start") + F.col("diagonal")
    phrases = (
        votes.where("exact").groupBy("row", "part", "start", "template", "label", "length", "runs", "diagonal").agg(F.count("*").alias("n")).where("n = runs")
        .select("row", "label", F.lit(True).alias("exact"), begin.alias("start"), (begin + F.col("length")).alias("end"), F.lit(1.0).alias("score"))
    )
    group = ["row", "part", "template"]
    along, onwards = Window.partitionBy(*group).orderBy("diagonal", "place"), Window.partitionBy(*group, "lane").orderBy("place", "at")
    spread = votes.where(~F.col("exact")).withColumn("step", F.col("diagonal") - F.lag("diagonal").over(along))
    lanes = spread.withColumn("lane", F.sum(F.when(F.col("step") > SLACK, 1).otherwise(0)).over(along))
    jumps = lanes.withColumn("step", F.col("place") - F.lag("place").over(onwards))
    spans = (
        jumps.withColumn("span", F.sum(F.when(F.col("step") > GAP + GRAM, 1).otherwise(0)).over(onwards))
        .groupBy(*group, "label", "length", "lane", "span")
        .agg(
            F.min("at").alias("first"), (F.max("at") + GRAM).alias("last"), F.min("place").alias("from"), (F.max("place") + GRAM).alias("to")
        )
        .where(F.col("last") - F.col("first") >= F.least(F.lit(ENOUGH), LEAST_SHARE * F.col("length")))
    )
    # The spans of a part go to its words together, as a part can be a long text with thousands of them.
    cut = lambda s: F.struct(
        s["template"], s["label"], s["length"], s["first"], s["last"], s["from"], s["to"],
        F.slice("text", (s["from"] + 1).cast("int"), (s["to"] - s["from"]).cast("int")).alias("own"),
    )
    together = spans.groupBy("row", "part").agg(F.collect_list(F.struct("template", "label", "length", "first", "last", "from", "to")).alias("spans"))
    size = F.col("last") - F.col("first")
    compared = (
        together.join(parts.select("row", "part", "start", F.col("words").alias("text")), ["row", "part"])
        .select("row", "start", F.inline(F.transform("spans", cut)))
        .join(known.select("template", "words"), "template")
        .select(
            "row", "label", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"),
            F.col("length").cast("bigint").alias("length"), size.cast("bigint").alias("size"),
            F.slice("words", F.col("first") + 1, size).alias("theirs"), "own",
        )
        .mapInArrow(_compared, "row bigint, label string, start bigint, end bigint, length bigint, size bigint, edits bigint")
    )
    same = F.col("size") - F.col("edits")
    notices = compared.withColumn("score", same / F.col("size")).where(
        (F.col("score") >= LEAST_SHARE) & (same >= F.least(F.lit(ENOUGH), LEAST_SHARE * F.col("length")))
    )
    return phrases.unionByName(notices.select("row", "label", F.lit(False).alias("exact"), "start", "end", "score"))


def label_licenses(docs: DataFrame, notices: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: id and n_words; of exact phrases the number, first and last word and labels; all
    labels; and the best score, 0 where nothing is found.

    ``notices`` has the columns text and label, for instance of whole license texts; without it the openings of common
    notices are looked for. Words are runs of letters, digits and characters outside ASCII, A-Z taken as a-z. A null
    text has no words; repeated rows and rows without an id are labelled like others; texts can have any length.
    """
    known = templates(common_notices(docs.sparkSession) if notices is None else notices)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    part = "struct<start: bigint, words: array<bigint>, places: array<bigint>, grams: array<bigint>>"
    hits = saved(
        rows.mapInArrow(partial(_stretches, known=hash_filter(known, "grams")), f"row bigint, id bigint, n_words bigint, parts array<{part}>"), "license-hits"
    )
    parts = hits.select("row", F.posexplode("parts").alias("part", "stretch")).select("row", "part", "stretch.*")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    exact = F.when(F.col("exact"), F.col("start"))
    summed = (
        license_spans(parts, known)
        .groupBy("row")
        .agg(
            F.count(exact).alias("n_base"), F.min(exact).alias("first_word"), F.max(exact).alias("last_word"),
            labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"), F.max("score").alias("score"),
        )
    )
    return hits.select("row", "id", "n_words").join(summed, "row", "left").drop("row").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
