"""The census population table of the nation and its states.

Codes carry leading zeros (``010``, ``01``) and a letter (``X`` for Puerto Rico), so the
schema is always declared: type inference would turn ``010`` into ``10``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CENSUS_SCHEMA = T.StructType(
    [
        T.StructField("sumlev", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("popestimate2019", T.LongType()),
        T.StructField("popest18plus2019", T.LongType()),
        T.StructField("pcnt_popest18plus", T.DoubleType()),
    ]
)

NATION = "010"
STATE = "040"


def conform_census(df: DataFrame) -> DataFrame:
    """Cast a census table's columns to the declared schema, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CENSUS_SCHEMA.fields])


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the census CSV (header line, upper-case names) with the declared schema."""
    return spark.read.schema(CENSUS_SCHEMA).option("header", True).csv(path)
