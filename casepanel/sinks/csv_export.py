"""CSV export of the delta panel and reading it back.

Options are chosen so that text survives a round trip exactly: leading and trailing
spaces are kept, quotes inside values are doubled (RFC 4180) and values may span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of the export.
EXPORT_COLUMNS = [
    "state",
    "country",
    "recordDate",
    "totalConfirmed",
    "totalDeaths",
    "totalRecovered",
    "id",
    "newConfirmed",
    "newDeaths",
    "newRecovered",
]

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("recordDate", T.DateType()),
        T.StructField("totalConfirmed", T.IntegerType()),
        T.StructField("totalDeaths", T.IntegerType()),
        T.StructField("totalRecovered", T.IntegerType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("newConfirmed", T.IntegerType()),
        T.StructField("newDeaths", T.IntegerType()),
        T.StructField("newRecovered", T.IntegerType()),
    ]
)

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
}


#: Rows of a part file, unless the number of files is set. A file is read by one task if its names have line breaks.
MOST_ROWS = 1_000_000


def export_frame(deltas: DataFrame) -> DataFrame:
    """The delta panel renamed and ordered for export."""
    return deltas.select(
        "state",
        "country",
        "recordDate",
        F.col("confirmed").alias("totalConfirmed"),
        F.col("deaths").alias("totalDeaths"),
        F.col("recovered").alias("totalRecovered"),
        "id",
        "newConfirmed",
        "newDeaths",
        "newRecovered",
    )


def write_deltas_csv(deltas: DataFrame, path: str, num_files: int | None = None, shuffle: bool = True) -> None:
    """Overwrite ``path`` with the delta panel as CSV part files, each with a header line.

    By default each partition of the panel writes its own files, of a million rows at most, in parallel and
    without a final shuffle. ``num_files`` sets the number of part files; with 1, for consumers of a single file, one
    task writes the whole panel. Without ``shuffle`` the tasks that write a set number of files also make the rows.
    """
    write_csv(export_frame(deltas), path, num_files, shuffle)


def write_csv(frame: DataFrame, path: str, num_files: int | None = None, shuffle: bool = True) -> None:
    """Overwrite ``path`` with ``frame`` as CSV part files, each with a header line.

    Without ``shuffle``, partitions of the frame are merged into ``num_files`` at most.
    """
    if num_files is None:
        out = frame
    else:
        out = frame.repartition(num_files) if shuffle else frame.coalesce(num_files)
    most = MOST_ROWS if num_files is None else 0
    out.write.mode("overwrite").options(**_CSV_OPTIONS, maxRecordsPerFile=most).csv(path)


def _values_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a value in these CSV files has a line break: then a line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return bool(spark.read.text(path).agg(F.bool_or(quotes % 2 == 1)).first()[0])


def read_exported_deltas(spark: SparkSession, path: str, keep_id: bool = False) -> DataFrame:
    """Every exported row of all part files in ``path``, typed; ``id`` dropped unless asked.

    The export holds no nulls, so no text is read as null: an empty quoted value reads
    back as the empty string it was. Large part files are read in pieces, unless names have line breaks.
    """
    df = (
        spark.read.schema(EXPORT_SCHEMA)
        .options(**_CSV_OPTIONS | {"multiLine": _values_span_lines(spark, path)})
        .option("nullValue", "\u0000")
        .csv(path)
    )
    return df if keep_id else df.drop("id")
