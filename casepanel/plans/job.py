"""The publishing job: report files in, delta panel out to the chosen sink.

Sinks:

- ``csv``: overwrite a folder with the delta panel as CSV.
- ``es``: write the panel as search documents in bulk form and the merged index contents
  (earlier index plus this run's documents, replacing documents of the same identity).

Either way the rejected lines are written, with their reason, to a quarantine table in the
output folder. A missing or unknown sink name is an error and nothing is written.

Run as ``python -m casepanel.plans.job SINK (--tables DIR | --reports FILES) --out DIR [--index DIR]``.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.operators import cleanse, documents
from casepanel.plans.context import ReportContext
from casepanel.session import build_session
from casepanel.sinks import csv_export, search_index
from casepanel.sources.reports import EIGHT, read_report_csv

SINKS = ("csv", "es")

def check_sink(sink: str | None) -> str:
    """The sink name if it is known; a missing or unknown name raises before any work."""
    if sink not in SINKS:
        raise ValueError(f"unknown sink {sink!r}; expected one of {', '.join(SINKS)}")
    return sink


def write_quarantine(ctx: ReportContext, out_dir: str) -> str:
    """Write the rejected lines of a run, with their reason, under ``out_dir``."""
    path = f"{out_dir.rstrip('/')}/quarantine"
    cleanse.rejected_lines(ctx.classified).write.mode("overwrite").parquet(path)
    return path


def export_csv(ctx: ReportContext, out_dir: str, num_files: int | None = None) -> str:
    """Write the panel as CSV to ``out_dir/deltas`` and the quarantine table beside it."""
    path = f"{out_dir.rstrip('/')}/deltas"
    write_quarantine(ctx, out_dir)
    if num_files == 1:
        csv_export.write_deltas_csv(ctx.unpacked_deltas, path, num_files, shuffle=False)
    else:
        csv_export.write_deltas_csv(ctx.deltas, path, num_files)
    return path


def publish_index(
    ctx: ReportContext, out_dir: str, previous_index: DataFrame
) -> tuple[DataFrame, str, str]:
    """Write this run's documents in bulk form and the merged index to new folders.

    Returns the documents sent and the two paths. Loading the same documents again into
    the merged index leaves it unchanged.
    """
    base = out_dir.rstrip("/")
    write_quarantine(ctx, out_dir)
    docs = documents.shape_documents(ctx.deltas)
    bulk_path, index_path = f"{base}/bulk", f"{base}/index"
    search_index.write_bulk_documents(docs, bulk_path, "gzip")
    merged = documents.upsert_by_identity(previous_index, docs)
    search_index.write_index(merged.drop("origin"), index_path)
    return docs, bulk_path, index_path


@dataclass(frozen=True)
class Connector:
    """A Spark data source that takes search documents: its name, where they go, its options."""

    fmt: str
    target: str
    options: dict[str, str] = field(default_factory=dict)


def run(
    spark: SparkSession,
    sink: str | None,
    tables: str | None,
    out_dir: str,
    index_dir: str | None = None,
    num_files: int | None = None,
    lines: DataFrame | None = None,
    connector: Connector | None = None,
) -> str:
    """Run the job for ``sink``; returns the folder holding the main output.

    Report lines come from ``lines`` if given, else from the tables. With a ``connector``, the
    ``es`` sink also hands it this run's documents.
    """
    check_sink(sink)
    ctx = ReportContext(spark, tables or "", given=lines)
    if sink == "csv":
        return export_csv(ctx, out_dir, num_files)
    previous = (
        spark.read.parquet(index_dir)
        if index_dir
        else ctx.table("index_documents")
        if tables
        else spark.createDataFrame([], search_index.DOCUMENT_SCHEMA)
    )
    _, bulk_path, index_path = publish_index(ctx, out_dir, previous)
    if connector:
        search_index.send_documents(search_index.read_bulk_documents(spark, bulk_path), connector.fmt, connector.target, connector.options)
    return index_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("sink", nargs="?")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of report tables")
    source.add_argument("--reports", help="path or pattern of report CSV files")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--index", help="earlier index contents (parquet); default: the tables' index_documents")
    parser.add_argument("--files", type=int, default=0, help="CSV part files (default: one for each partition)")
    parser.add_argument("--connector", help="Spark data source that takes the documents of sink es")
    parser.add_argument("--target", help="where the connector puts them")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of the connector")
    args = parser.parse_args(argv)
    check_sink(args.sink)
    if bool(args.connector) != bool(args.target):
        parser.error("--connector and --target go together")
    connector = Connector(args.connector, args.target, dict(o.split("=", 1) for o in args.option)) if args.connector else None
    spark = build_session()
    lines = read_report_csv(spark, args.reports).withColumn("layout", F.lit(EIGHT)) if args.reports else None
    print(run(spark, args.sink, args.tables, args.out, args.index, args.files or None, lines, connector))


if __name__ == "__main__":
    main()
