"""Readers for report lines: the two stored report tables and raw report CSV files.

Report files come in two layouts. The early one has six columns; from March 2020 on, files
carry latitude and longitude too. Both bind by position in CSV form (the header line is
skipped, not matched), so a short line reads as null trailing fields and a bad number
nulls only that field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casepanel.functions.dates import report_date_from_path

EIGHT = "eight"
SIX = "six"

# Positional layout of a report CSV file (eight columns).
REPORT_CSV_SCHEMA = T.StructType(
    [
        T.StructField("province_state", T.StringType()),
        T.StructField("country_region", T.StringType()),
        T.StructField("last_update", T.StringType()),
        T.StructField("confirmed", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("recovered", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# The two stored tables of report lines: a line's fields with its file and the time when that was written.
EIGHT_COLUMNS = T.StructType(
    [T.StructField("source_file", T.StringType()), *REPORT_CSV_SCHEMA, T.StructField("file_modified", T.TimestampNTZType())]
)
SIX_COLUMNS = T.StructType([f for f in EIGHT_COLUMNS if f.name not in ("latitude", "longitude")])


def table_path(root: str, name: str) -> str:
    """Path of the parquet table ``name`` under a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_declared(spark: SparkSession, root: str, name: str, layout: T.StructType) -> DataFrame:
    """The stored table ``name``, whose columns have to be those of ``layout``.

    A missing column or one of another type is an error that names it. Further columns are left out.
    """
    table = read_table(spark, root, name)
    found = {field.name: field.dataType for field in table.schema}
    wrong = [f"{f.name} is {found[f.name].simpleString() if f.name in found else 'missing'}, not {f.dataType.simpleString()}" for f in layout if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"table {name} doesn't have the declared layout: {'; '.join(wrong)}")
    return table.select(*layout.fieldNames())


# Columns whose hash spreads report lines evenly: lines of one file differ in their place
# and lines of one place differ in their file, so neither a large file nor a large place
# lands in one partition. Only columns every cleaning job reads, so that column pruning
# still removes the others before the shuffle.
SPREAD_KEYS = ["source_file", "province_state", "country_region"]


#: Number of partitions to spread report lines over before cleaning; unset means as read.
#: Worth setting where a table is one large row group, which a single task would clean.
SPREAD_SETTING = "spark.casepanel.inputPartitions"


def spread_input(df: DataFrame, keys: list[str]) -> DataFrame:
    """Report lines spread by a hash of ``keys`` if the session asks for it.

    The hash partitioning is deterministic, so a recomputed partition after a lost executor
    holds the same rows.
    """
    partitions = df.sparkSession.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(partitions), *keys) if partitions else df


# How report, feed and census files are written: quotes doubled inside quoted fields, spaces kept.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def source_path() -> Column:
    """The path of the file that a row was read from, as it is named: Spark encodes it."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """All report lines of both stored layouts, stacked by column name.

    Columns are those of the eight-column table plus ``layout`` (``eight`` or ``six``);
    early lines have null coordinates. Repeats are kept.
    """
    daily = read_declared(spark, root, "daily_reports", EIGHT_COLUMNS).withColumn("layout", F.lit(EIGHT))
    early = read_declared(spark, root, "early_reports", SIX_COLUMNS).withColumn("layout", F.lit(SIX))
    return spread_input(union_reports_by_name(daily, early), SPREAD_KEYS)


def union_reports_by_name(*frames: DataFrame) -> DataFrame:
    """Stack report frames by column name, filling columns a frame lacks with null.

    Column order follows the first frame, then columns only later frames have.
    """
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def read_report_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read report CSV files by the declared eight-column layout, binding fields by position.

    Adds ``source_file`` (the full path of the file a line came from), ``file_modified``
    (the file's modification time) and ``recordDate`` (the date the file name states).
    Six-column files read with null coordinates. Strings keep their spaces.
    """
    df = (
        spark.read.schema(REPORT_CSV_SCHEMA)
        .options(header=True, multiLine=True, **CSV_OPTIONS)
        .csv(path)
    )
    return df.select(
        *REPORT_CSV_SCHEMA.fieldNames(),
        source_path().alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
    ).withColumn("recordDate", report_date_from_path(F.col("source_file")))


def csv_lines(text: Column) -> Column:
    """The lines of CSV text that aren't empty. Line breaks inside quoted fields don't end a line."""
    return F.regexp_extract_all(text, F.lit(r'(?:[^"\r\n]++|(?<![^,\r\n])"[^"]*+(?:""[^"]*+)*+"|")++'), F.lit(0))


def parse_report_files(files: DataFrame) -> DataFrame:
    """Report lines from whole files held as text: ``source_file``, ``file_modified``, ``content``.

    Read like :func:`read_report_csv`, one line a row: the header is skipped, missing and empty fields
    are null, and a count that is no whole number is null by itself.
    """
    lines = csv_lines(F.col("content"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REPORT_CSV_SCHEMA)
    fields = F.from_csv("line", schema, {"mode": "PERMISSIVE", **CSV_OPTIONS})
    return (
        files.select("source_file", "file_modified", lines.alias("lines"))
        .select("source_file", "file_modified", F.explode(F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1)))).alias("line"))
        .select(fields.alias("fields"), "source_file", "file_modified")
        .select("source_file", "fields.*", "file_modified", F.lit(EIGHT).alias("layout"))
    )


def scan_daily_reports(lines: DataFrame) -> DataFrame:
    """Report lines in the positional eight-column order, with their file and report date.

    Nothing is rejected here; ``recordDate`` is null when the file name states no date.
    """
    return lines.select(
        *REPORT_CSV_SCHEMA.fieldNames(),
        "source_file",
        report_date_from_path(F.col("source_file")).alias("recordDate"),
    )


def read_csv_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV with names from the header, types inferred from the values, empty as null.

    Meant for exploring files whose layout is not declared; typed jobs should declare it.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("nullValue", "")
        .options(multiLine=True, **CSV_OPTIONS)
        .csv(path)
        .withColumn("source_file", source_path())
    )
