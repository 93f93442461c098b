"""From raw documents to a training mix, in five stages.

Each stage takes (spark, documents, folder of tables) and returns documents, which are written before the next
one starts: a lost executor never reaches back past the last stage. A stage tells rows apart by doc_id and leaves a
row without one in place, so :func:`run` numbers the rows first and gives them their ids back at the end. Null
texts count as empty ones and go with the other short texts; texts can have any length; other columns,
whatever they are called, stay as they are. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm import contamination, mixing, near_duplicates, quality, secrets
from casepanel.llm.jobs import document_sizes, source_targets
from casepanel.llm.tables import saved


#: Holds the documents' own ids while the stages run.
OWN_ID = "__own_doc_id"


def _column(name: str) -> Column:
    """The column of this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in the only column of ``ids``."""
    gone = ids.toDF("__gone").distinct()
    return docs.join(gone, F.col("doc_id") == F.col("__gone"), "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves, or look bad to the quality rules."""
    judged = quality.judge_quality(saved(quality.measures(docs), "measures"))
    return _without(docs, judged.where(~F.col("kept")).select("doc_id"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of every group of near copies."""
    found = near_duplicates.near_duplicates(docs)
    return _without(docs, found.where(~F.col("kept")).select("id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return _without(docs, contamination.find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("id"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces credentials in the texts; n_chars follows."""
    found = secrets.scan_secrets(docs).where(F.size("spans") > 0).select(F.col("doc_id").alias("__id"), F.col("spans").alias("__spans"))
    masked = docs.join(found.dropDuplicates(["__id"]), F.col("doc_id") == F.col("__id"), "left").withColumn(
        "text", F.when(F.col("__spans").isNotNull(), secrets.mask(F.col("text"), F.col("__spans"))).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.when(F.col("__spans").isNotNull(), length).otherwise(F.col("n_chars")))
    return masked.select(*map(_column, docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or leaves out documents until every source has its share of words.

    A document that is taken n times has n rows, numbered from 1 in the column copy_number, which takes the place
    of an earlier column of that name.
    """
    sizes = saved(document_sizes(docs), "sizes")
    mixed = mixing.mix_sources(sizes, source_targets(sizes)).select(F.col("id").alias("__id"), F.col("copies").alias("__copies"))
    numbers = F.sequence(F.lit(1), F.coalesce("__copies", F.lit(1)))
    return (
        docs.join(mixed.dropDuplicates(["__id"]), F.col("doc_id") == F.col("__id"), "left")
        .where(F.coalesce("__copies", F.lit(1)) > 0)
        .select(*[_column(c) for c in docs.columns if c != "copy_number"], F.explode(numbers).alias("copy_number"))
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` in ``root``; of near copies the first row stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    own_type = docs.schema["doc_id"].dataType
    docs = saved(docs.withColumn(OWN_ID, F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id()), "numbered")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, root), "stage")
    return docs.withColumn("doc_id", F.col(OWN_ID).cast(own_type)).drop(OWN_ID)
