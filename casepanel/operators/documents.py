"""Search-index documents: shaping panel rows into documents and merging them into the
contents of an earlier index.

A document's identity is (state, country, recordDate). Its ``id`` is a 32-bit hash that
collides now and then, so merges never key on ``id`` alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDENTITY = ["state", "country", "recordDate"]
DOCUMENT_FIELDS = [
    "id",
    "recordDate",
    "state",
    "country",
    "totalConfirmed",
    "newConfirmed",
    "totalDeaths",
    "newDeaths",
    "totalRecovered",
    "newRecovered",
]
COMPARED = [f for f in DOCUMENT_FIELDS if f not in IDENTITY]


def shape_documents(deltas: DataFrame) -> DataFrame:
    """One document per panel row, in document field order."""
    return deltas.select(
        "id",
        "recordDate",
        "state",
        "country",
        F.col("confirmed").alias("totalConfirmed"),
        "newConfirmed",
        F.col("deaths").alias("totalDeaths"),
        "newDeaths",
        F.col("recovered").alias("totalRecovered"),
        "newRecovered",
    )


def panel_of(docs: DataFrame) -> DataFrame:
    """Documents as panel rows, with the panel's column names and order."""
    return docs.select(
        "state", "country", "recordDate",
        *[F.col(f"total{c}").alias(c.lower()) for c in ("Confirmed", "Deaths", "Recovered")],
        "id", "newConfirmed", "newDeaths", "newRecovered",
    )


def upsert_by_identity(old: DataFrame, new: DataFrame) -> DataFrame:
    """The index after loading ``new`` documents over ``old`` contents.

    One row per identity in either input, which each have it once: the new document where
    there is one (origin ``new``), else the old one unchanged (``kept``). Loading the same
    documents twice gives the same index.
    """
    sides = [df.select(*IDENTITY, F.struct(*COMPARED).alias(name)) for df, name in ((old, "_old"), (new, "_new"))]
    both = sides[0].join(sides[1], IDENTITY, "full").withColumn("doc", F.coalesce("_new", "_old"))
    return both.select(
        *[F.col(f"doc.{f}").alias(f) if f in COMPARED else F.col(f) for f in DOCUMENT_FIELDS],
        F.when(F.col("_new").isNotNull(), F.lit("new")).otherwise(F.lit("kept")).alias("origin"),
    )


def changed_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """New documents that the old index lacks (``added``) or holds with another id or
    count (``updated``); identical documents are left out."""
    previous = old.select(*IDENTITY, F.struct(*COMPARED).alias("_old"))
    joined = new.join(previous, IDENTITY, "left")
    differs = F.struct(*COMPARED) != F.col("_old")
    change = F.when(F.col("_old").isNull(), F.lit("added")).when(differs, F.lit("updated"))
    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(*DOCUMENT_FIELDS, "change")
    )


def stale_index_documents(
    old: DataFrame, locations: DataFrame, dates: list[dt.date]
) -> DataFrame:
    """Old documents whose identity the new panel lacks, with ``location_gone`` when the
    panel has no row for the location at all, else ``date_gone``.

    The panel is complete (every location on every report date), so an identity is present
    exactly when its location is among ``locations`` and its date among ``dates``; the
    panel itself is never joined.
    """
    present = locations.select("state", "country").distinct().withColumn("_located", F.lit(True))
    joined = old.join(present, ["state", "country"], "left")
    in_dates = F.col("recordDate").isin(dates) if dates else F.lit(False)
    return (
        joined.where(F.col("_located").isNull() | ~in_dates)
        .withColumn(
            "reason",
            F.when(F.col("_located").isNull(), F.lit("location_gone")).otherwise(
                F.lit("date_gone")
            ),
        )
        .select(*DOCUMENT_FIELDS, "reason")
    )


def document_id_collisions(deltas: DataFrame) -> DataFrame:
    """Ids shared by two or more panel rows, with the keys that share them.

    Rows are partitioned by id once; the count per id and the key lists of the (rare)
    shared ids come from that one partitioning.
    """
    key_text = F.concat_ws(
        "|", F.col("state"), F.col("country"), F.date_format("recordDate", "yyyy-MM-dd")
    )
    counted = deltas.select(
        "id", key_text.alias("key"), F.count(F.lit(1)).over(Window.partitionBy("id")).alias("n")
    )
    return (
        counted.where(F.col("n") >= 2)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("key")).alias("keys"))
    )
