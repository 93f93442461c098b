"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casepanel.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table and read back.

    What is read more than once is computed once, the plan of an iteration stays short, and a
    lost executor costs only a new read. The table lies in a new folder below
    ``spark.checkpoint.dir``.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
