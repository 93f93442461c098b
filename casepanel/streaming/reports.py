"""Incremental panel maintenance while report files keep arriving.

Report files land in a folder (as CSV files named ``MM-dd-yyyy.csv``, or as parquet files
of report lines that carry ``source_file``). Structured Streaming reads new files in
micro-batches, with its progress checkpointed in the given folder, so a restart resumes
exactly after the last committed batch.

Output is written idempotently: each micro-batch writes what it adds to
``<out>/epoch=<batch id>`` with overwrite, so a batch replayed after a failure rewrites
the same folder instead of adding to it. An epoch of the sums holds those of its own lines,
and the current sums are their totals (:func:`current_sums`), so no sums have to stay in
memory between batches. An epoch of the panel holds whole rows, and the latest one counts.
Compacting folds the epochs written so far into one base table so reads stay cheap. Late
files simply add to the sums of their date.

With a lateness bound (:func:`start_finalized_sums`), the stream instead uses a watermark on
the report date: a date's sums are emitted once, when the watermark passes it, and lines of
files older than the bound are dropped from the running totals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from casepanel.operators import cleanse, panel
from casepanel.sources.reports import CSV_OPTIONS, REPORT_CSV_SCHEMA, source_path

# Stored layout of report lines (the eight-column table layout).
LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("country_region", T.StringType()),
        T.StructField("last_update", T.StringType()),
        T.StructField("confirmed", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("recovered", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("file_modified", T.TimestampNTZType()),
    ]
)

SUM_KEY = ["state", "country", "recordDate"]
# Stored sums lie in a folder for each report date, so that a batch reads only the dates that it needs.
SUM_SCHEMA = "state string, country string, confirmed bigint, deaths bigint, recovered bigint, lines bigint, epoch bigint, recordDate date"


def read_report_stream(
    spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming frame of report lines from files arriving under ``landing``.

    ``fmt="csv"`` reads report CSV files by the declared positional layout and takes
    ``source_file`` from each file's path; ``fmt="parquet"`` reads stored report lines.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        raw = (
            reader.schema(REPORT_CSV_SCHEMA)
            .options(header=True, multiLine=True, **CSV_OPTIONS)
            .csv(landing)
        )
        return raw.select(
            source_path().alias("source_file"),
            *REPORT_CSV_SCHEMA.fieldNames(),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
        )
    if fmt == "parquet":
        return reader.schema(LINE_SCHEMA).parquet(landing)
    raise ValueError(f"unsupported landing format {fmt!r}")


def _batch_sums(clean: DataFrame) -> DataFrame:
    """Sums of one batch's lines per location and report date, without those of rejected lines, which
    have no whole key."""
    return panel.sum_by_location_day(clean).where(F.col("lines") > 0)


def _write_sums(sums: DataFrame, path: str) -> None:
    """One file for each report date; a date has one row for a location at most."""
    sums.repartition("recordDate").write.mode("overwrite").partitionBy("recordDate").parquet(path)


def _epoch_writer(out: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        _write_sums(_batch_sums(batch), f"{out.rstrip('/')}/epoch={epoch_id}")

    return write


def start_daily_sums(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the sums stream and the quarantine stream of rejected lines.

    Both queries checkpoint under ``checkpoint``; sums go to ``out/sums`` (one folder per
    epoch) and rejected lines, with their reason, to ``out/quarantine`` through the
    exactly-once file sink. With ``available_now`` the queries process every file present
    and stop; otherwise they keep running.
    """
    lines = read_report_stream(spark, landing, fmt, max_files_per_trigger)
    base, ckpt = out.rstrip("/"), checkpoint.rstrip("/")

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer

    sums_query = trigger(
        cleanse.clean_all(cleanse.classify_lines(lines))
        .writeStream.foreachBatch(_epoch_writer(f"{base}/sums"))
        .option("checkpointLocation", f"{ckpt}/sums")
    ).start()
    return [sums_query, _start_quarantine(lines, base, ckpt, available_now)]


def _start_quarantine(lines: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write rejected lines, with their reason, to ``out/quarantine``."""
    writer = (
        cleanse.rejected_lines(cleanse.classify_lines(lines))
        .writeStream.format("parquet")
        .option("path", f"{out}/quarantine")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _with_next(days: set[dt.date], dates: list[dt.date]) -> list[dt.date]:
    """``days`` and the report date after each, whose changes refer to it."""
    return [day for i, day in enumerate(dates) if day in days or (i and dates[i - 1] in days)]


def _rows_on(sums: DataFrame, locations: DataFrame, wanted: list[dt.date], dates: list[dt.date]) -> DataFrame:
    """Panel rows of ``locations`` on some of the report dates, from the sums of these dates and of
    the one before each.

    Every location gets an empty line on the first of them, so that those without sums have rows too.
    """
    chosen = set(wanted)
    needed = [day for i, day in enumerate(dates) if day in chosen or dates[i + 1 : i + 2] and dates[i + 1] in chosen]
    own = sums.where(F.col("recordDate").isin(needed)).join(locations, panel.LOCATION, "left_semi")
    values = [*panel.COUNTS, "lines"]
    blank = locations.select(*panel.LOCATION, F.lit(needed[0]).alias("recordDate"), *[F.lit(0).cast("bigint").alias(c) for c in values])
    filled = own.unionByName(blank).groupBy(*SUM_KEY).agg(*[F.sum(c).alias(c) for c in values])
    return panel.panel_rows(filled, needed).where(F.col("recordDate").isin(wanted))


def _deltas_writer(out: str):
    base = out.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession

        def first_seen(name: str, values: DataFrame) -> tuple[DataFrame, DataFrame]:
            """What earlier epochs had of ``values``' kind, and what this one adds, which is written."""
            path = f"{base}/{name}"
            known = spark.read.parquet(path).where(F.col("epoch") < epoch_id).drop("epoch") if epoch_id else values.limit(0)
            values.join(known, values.columns, "left_anti").write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
            return known, spark.read.parquet(f"{path}/epoch={epoch_id}")

        _write_sums(_batch_sums(batch), f"{base}/sums/epoch={epoch_id}")
        changed = spark.read.schema(SUM_SCHEMA).parquet(f"{base}/sums/epoch={epoch_id}").select(*SUM_KEY, *panel.COUNTS, "lines")
        touched = changed.select(*panel.LOCATION).distinct()
        known, arrived = first_seen("locations", touched)
        old_dates, new_dates = (panel.report_dates(d) for d in first_seen("panel_dates", changed.select("recordDate").distinct()))
        dates = sorted({*old_dates, *new_dates})

        sums = current_sums(spark, base)
        # New locations have a row on every date and no earlier sums, touched ones change where they
        # reported, and all others only have new dates to add.
        rows = panel.panel_rows(changed.join(arrived, panel.LOCATION, "left_semi"), dates)
        parts = [
            (known.join(touched, panel.LOCATION, "left_semi"), set(panel.report_dates(changed))),
            (known.join(touched, panel.LOCATION, "left_anti"), set(new_dates)),
        ]
        for locations, days in parts:
            if days:
                rows = rows.unionByName(_rows_on(sums, locations, _with_next(days, dates), dates))
        panel.daily_deltas(rows).write.mode("overwrite").parquet(f"{base}/deltas/epoch={epoch_id}")

    return write


def start_daily_deltas(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start a stream that keeps the delta panel current as files arrive, and the quarantine
    stream of rejected lines.

    Each micro-batch updates the sums, then writes the panel rows that change: a new report date
    adds a row for every location, a late file changes its date and the next one where it
    reports, and a new location has a row on every date. Outputs are written per epoch with
    overwrite, so a replayed batch rewrites the same folders. Read the panel with
    :func:`current_deltas` and fold old epochs with :func:`compact_deltas`.
    """
    lines = read_report_stream(spark, landing, fmt, max_files_per_trigger)
    base, ckpt = out.rstrip("/"), checkpoint.rstrip("/")
    writer = (
        cleanse.clean_all(cleanse.classify_lines(lines))
        .writeStream.foreachBatch(_deltas_writer(base))
        .option("checkpointLocation", f"{ckpt}/deltas")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return [writer.start(), _start_quarantine(lines, base, ckpt, available_now)]


def _latest_base(spark: SparkSession, compacted: str) -> int | None:
    try:
        row = spark.read.parquet(compacted).select(F.max("upto")).first()
    except AnalysisException:
        return None
    return row[0] if row else None


def _latest(versions: DataFrame) -> DataFrame:
    """Per location and report date, the row of the latest epoch."""
    values = [c for c in versions.columns if c not in SUM_KEY and c != "epoch"]
    return versions.groupBy(*SUM_KEY).agg(*[F.max_by(c, "epoch").alias(c) for c in values])


def _total(versions: DataFrame) -> DataFrame:
    """Per location and report date, the sums of all epochs."""
    return _summed(versions, SUM_KEY)


def _versions(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    """The rows of all epochs, those that were compacted as one epoch.

    Only the base table and the later epoch folders are read (the older ones are pruned by their
    partition value).
    """
    versions = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    base_upto = _latest_base(spark, f"{path}_compacted")
    if base_upto is None:
        return versions
    base = (
        spark.read.parquet(f"{path}_compacted/upto={base_upto}")
        .withColumn("epoch", F.lit(base_upto).cast(versions.schema["epoch"].dataType))
        .select(*versions.columns)
    )
    return versions.where(F.col("epoch") > base_upto).unionByName(base)


def _compact(
    spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame], write: Callable[[DataFrame, str], None], schema: str | None = None
) -> int | None:
    """Fold every epoch written so far under ``path`` into one base table
    ``<path>_compacted/upto=<last epoch>``; returns that epoch (None if nothing was written).

    Safe to run while the stream keeps writing: later epochs are read on top of the base.
    Nothing is deleted; older folders are simply no longer read.
    """
    try:
        last = spark.read.parquet(path).select(F.max("epoch")).first()[0]
    except AnalysisException:
        return None
    if last is not None and last != _latest_base(spark, f"{path}_compacted"):
        write(fold(_versions(spark, path, schema).where(F.col("epoch") <= last)), f"{path}_compacted/upto={last}")
    return last


def compact_sums(spark: SparkSession, out: str) -> int | None:
    """Compact the sums written by :func:`start_daily_sums`."""
    return _compact(spark, f"{out.rstrip('/')}/sums", _total, _write_sums, SUM_SCHEMA)


def compact_deltas(spark: SparkSession, out: str) -> int | None:
    """Compact the panel and the sums written by :func:`start_daily_deltas`."""
    compact_sums(spark, out)
    return _compact(spark, f"{out.rstrip('/')}/deltas", _latest, lambda rows, path: rows.write.parquet(path))


def current_sums(spark: SparkSession, out: str) -> DataFrame:
    """Current per-location, per-date sums maintained by :func:`start_daily_sums`."""
    return _total(_versions(spark, f"{out.rstrip('/')}/sums", SUM_SCHEMA))


def current_deltas(spark: SparkSession, out: str) -> DataFrame:
    """The delta panel maintained by :func:`start_daily_deltas`."""
    return _latest(_versions(spark, f"{out.rstrip('/')}/deltas", None)).select(
        *SUM_KEY, *panel.COUNTS, "id", *panel.NEW.values()
    )


def latest_totals(sums: DataFrame) -> DataFrame:
    """Per location, its latest reported date and the sums on that date."""
    values = [F.max_by(c, "recordDate").alias(c) for c in [*panel.COUNTS, "lines"]]
    return sums.groupBy(*panel.LOCATION).agg(F.max("recordDate").alias("last_date"), *values)


def _dated_lines(lines: DataFrame) -> DataFrame:
    """Kept lines with ``event_time``, the day that the watermark follows.

    That is the report date, or the day on which the file was written if it is earlier: a file
    misnamed with a future date can't end the wait for others.
    """
    day = F.least(F.col("recordDate"), F.to_date("file_modified"))
    return cleanse.kept_lines(cleanse.classify_lines(lines)).select(
        *SUM_KEY,
        *[F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in panel.COUNTS],
        F.lit(1).cast("bigint").alias("lines"),
        day.cast("timestamp").alias("event_time"),
    )


def _summed(frame: DataFrame, keys: list[str]) -> DataFrame:
    return frame.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in [*panel.COUNTS, "lines"]])


def start_finalized_sums(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    lateness_days: int,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream that finalises each date's sums once no file older than
    ``lateness_days`` behind the newest report date is expected.

    The watermark bounds the state kept: a (location, date) group is emitted once and then
    dropped from the state store; lines of dates already behind the watermark are left out, and
    :func:`late_sums` tells which.
    """
    lines = read_report_stream(spark, landing, fmt, max_files_per_trigger)
    finalized = _summed(_dated_lines(lines).withWatermark("event_time", f"{lateness_days} days"), [*SUM_KEY, "event_time"])
    writer = (
        finalized.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out.rstrip('/')}/finalized")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/finalized")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def late_sums(lines: DataFrame, out: str) -> DataFrame:
    """What the lateness bound left out of ``lines``, all report lines that have arrived.

    One row per location, report date and ``event_time`` with lines that came too late: their sums,
    their number, and the reason ``too_late``. A late line shows as soon as its date or a later one is final.
    """
    final = lines.sparkSession.read.parquet(f"{out.rstrip('/')}/finalized")
    counted = [(-F.col(c)).alias(c) for c in [*panel.COUNTS, "lines"]]
    left = _dated_lines(lines).unionByName(final.select(*SUM_KEY, *counted, "event_time"))
    newest = final.agg(F.max("event_time")).first()[0]
    return (
        _summed(left.where(F.col("event_time") <= F.lit(newest)), [*SUM_KEY, "event_time"])
        .where("lines > 0")
        .withColumn("reason", F.lit("too_late"))
    )


def finalized_deltas(spark: SparkSession, out: str) -> DataFrame:
    """The delta panel over the dates finalised so far.

    The sums are shuffled once, by location, as the panel needs them.
    """
    final = spark.read.parquet(f"{out.rstrip('/')}/finalized")
    sums = _summed(final.repartition(*panel.LOCATION), SUM_KEY)
    return panel.daily_deltas(panel.panel_rows(sums, panel.report_dates(final)))
