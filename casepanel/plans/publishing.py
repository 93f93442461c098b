"""Named jobs that publish the panel: CSV export and read-back, search documents, index
merges and ordered views.

Outputs go to fresh folders under the shared checkpoint folder; each job returns what it
wrote, read back, so the result reflects the files rather than a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casepanel.operators import documents, ranking
from casepanel.operators.documents import DOCUMENT_FIELDS
from casepanel.plans import job
from casepanel.plans.context import ReportContext
from casepanel.session import work_dir
from casepanel.sinks import csv_export, search_index
from casepanel.sources.reports import parse_report_files, read_table
from casepanel.sources.time_series import parse_time_series_files


def export_deltas_csv(
    spark: SparkSession, root: str, sink: str = "csv", num_files: int | None = 1
) -> DataFrame:
    """Run the job's ``csv`` sink and return the exported folder read back.

    With ``num_files`` None every partition writes a part file of its own, as a large panel needs.
    """
    job.check_sink(sink)
    out = work_dir(spark, "export")
    path = job.run(spark, sink, root, out, num_files=num_files)
    return csv_export.read_exported_deltas(spark, path, keep_id=True)


def scan_exported_deltas(spark: SparkSession, root: str, num_files: int | None = None) -> DataFrame:
    """Export the panel and read every part file back, without ``id``.

    Every partition writes a part file of its own, unless ``num_files`` sets their number.
    """
    out = work_dir(spark, "export")
    path = job.run(spark, "csv", root, out, num_files=num_files)
    return csv_export.read_exported_deltas(spark, path)


def publish_deltas_index(spark: SparkSession, root: str, sink: str = "es") -> DataFrame:
    """Run the job's ``es`` sink; returns the documents sent, read back from the bulk files."""
    job.check_sink(sink)
    ctx = ReportContext(spark, root)
    out = work_dir(spark, "publish")
    _, bulk_path, _ = job.publish_index(ctx, out, ctx.table("index_documents"))
    return search_index.read_bulk_documents(spark, bulk_path)


def publish_report_files(spark: SparkSession, root: str, sink: str = "csv") -> DataFrame:
    """Run the job on whole report files held as text (table ``report_files``); returns the panel
    that was published, the same for both sinks."""
    job.check_sink(sink)
    return _published(spark, sink, parse_report_files(read_table(spark, root, "report_files")))


def publish_time_series_files(spark: SparkSession, root: str, sink: str = "csv") -> DataFrame:
    """Run the job on time-series files held as text (table ``time_series_files``), which have a column
    for each date; returns the panel that was published, the same for both sinks."""
    job.check_sink(sink)
    return _published(spark, sink, parse_time_series_files(read_table(spark, root, "time_series_files")))


def _published(spark: SparkSession, sink: str, lines: DataFrame) -> DataFrame:
    """The panel of these report lines, read back from where the job published it."""
    path = job.run(spark, sink, None, work_dir(spark, "publish"), lines=lines)
    published = csv_export.read_exported_deltas(spark, path, keep_id=True) if sink == "csv" else spark.read.parquet(path)
    return documents.panel_of(published)


def upsert_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The earlier index merged with this run's documents, written to a new location and
    read back, with each row's origin."""
    ctx = ReportContext(spark, root)
    merged = documents.upsert_by_identity(
        ctx.table("index_documents"), documents.shape_documents(ctx.deltas)
    )
    path = work_dir(spark, "index")
    merged.write.parquet(path)
    return spark.read.parquet(path).select(*DOCUMENT_FIELDS, "origin")


def changed_documents(spark: SparkSession, root: str) -> DataFrame:
    """This run's documents that are new to the earlier index or differ from it."""
    ctx = ReportContext(spark, root)
    return documents.changed_documents(
        ctx.table("index_documents"), documents.shape_documents(ctx.deltas)
    )


def stale_index_documents(spark: SparkSession, root: str) -> DataFrame:
    """Earlier index documents that this run does not replace, with the reason."""
    ctx = ReportContext(spark, root)
    return documents.stale_index_documents(ctx.table("index_documents"), ctx.stable_sums, ctx.dates)


def document_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Panel keys that share one 32-bit document id."""
    return documents.document_id_collisions(ReportContext(spark, root).deltas)


def sort_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel with each row's position in export order."""
    ctx = ReportContext(spark, root)
    return ranking.sort_panel(ctx.deltas, ctx.stable_sums, ctx.dates)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five clean report rows in a defined order."""
    return ranking.preview_rows(ReportContext(spark, root).clean)
