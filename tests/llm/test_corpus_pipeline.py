"""The pipeline on the small tables, and its stages on rows without ids or texts."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_keeps_columns_and_takes_odd_rows(spark, small_tables):
    docs = spark.createDataFrame(
        [(None, None, None, None, None, 1), (1, "", "en", "a", 0, 2), (2, "word " * 3, None, None, 15, 3)],
        "doc_id long, text string, lang string, source string, n_chars long, __n long",
    )
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            result = stage(spark, table, small_tables)
            assert result.columns[: len(docs.columns)] == docs.columns, name
            assert result.count() <= 3 * table.count()


def test_result_comes_from_the_documents(spark, small_tables):
    rows = corpus_pipeline.run(spark, small_tables).select("doc_id", "copy_number").collect()
    assert rows and len(rows) == len(set(rows)) and {r["copy_number"] for r in rows} <= {1, 2, 3}


def test_rows_without_or_with_the_same_id_and_the_result_as_input(spark, small_tables, scratch):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, small_tables).where("length(text) > 500").orderBy("doc_id").limit(20)
    copies = good.unionByName(good).unionByName(good.withColumn("doc_id", F.lit(None).cast("long")))
    folder = Path(scratch)
    copies.withColumn("meta.lang", F.lit("x")).write.parquet(str(folder / "documents.parquet"))
    (folder / "benchmark.parquet").symlink_to(Path(small_tables) / "benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(folder))
    first = mixed.where("copy_number = 1")
    assert first.count() == first.select("text").distinct().count() > 0
    assert mixed.columns == [*docs.columns, "meta.lang", "copy_number"]

    again = folder / "again"
    again.mkdir()
    mixed.write.parquet(str(again / "documents.parquet"))
    (again / "benchmark.parquet").symlink_to(Path(small_tables) / "benchmark.parquet")
    twice = corpus_pipeline.run(spark, str(again))
    assert twice.columns == mixed.columns
    assert twice.where("copy_number = 1").count() <= first.count()
