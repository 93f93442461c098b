"""The publishing job end to end on the small tables: both sinks and a repeated publish."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from casepanel.operators.documents import DOCUMENT_FIELDS, panel_of
from casepanel.plans import job
from casepanel.plans.context import ReportContext
from casepanel.sinks import csv_export
from casepanel.sources.reports import parse_report_files, read_report_csv


def test_csv_sink(spark, small_tables, scratch):
    path = job.run(spark, "csv", small_tables, scratch, num_files=1)
    back = csv_export.read_exported_deltas(spark, path, keep_id=True)
    deltas = ReportContext(spark, small_tables).deltas
    assert back.count() == deltas.count()
    assert len(list(Path(path).glob("part-*.csv"))) == 1
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.count() > 0 and quarantine.where("reason is null").count() == 0


def test_csv_sink_writes_in_parallel_unless_asked(spark, small_tables, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = job.run(spark, "csv", small_tables, scratch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(Path(path).glob("part-*.csv"))) > 1


def test_es_sink_is_idempotent(spark, small_tables, scratch):
    first = job.run(spark, "es", small_tables, f"{scratch}/one")
    second = job.run(spark, "es", small_tables, f"{scratch}/two", index_dir=first)
    a = spark.read.parquet(first).select(*DOCUMENT_FIELDS)
    b = spark.read.parquet(second).select(*DOCUMENT_FIELDS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    old = ReportContext(spark, small_tables).table("index_documents")
    keys = ["state", "country", "recordDate"]
    assert a.select(*keys).distinct().count() == a.count()
    assert old.select(*keys).join(a.select(*keys), keys, "left_anti").count() == 0


def test_connector_takes_the_documents(spark, small_tables, scratch):
    """A file format stands in for a search engine's connector."""
    given = job.Connector("json", f"{scratch}/sent", {"dateFormat": "dd.MM.yyyy"})
    index = spark.read.parquet(job.run(spark, "es", small_tables, f"{scratch}/out", connector=given))
    sent = spark.read.json(given.target)
    assert set(sent.columns) == set(DOCUMENT_FIELDS) and sent.where("recordDate rlike '^[0-9]{2}[.]'").count() == sent.count()
    assert sent.count() == ReportContext(spark, small_tables).deltas.count() <= index.count()


def test_report_files_to_both_sinks(spark, scratch):
    """Made-up files: doubled quotes, a comma label, a short line, text for a count, odd names."""
    header = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude\n"
    files = {
        "03-14-2020.csv": '"Place ""P"", TX",US,3/14/20 1:00,5,1,0,1.0,2.0\r\nBavaria,Germany,3/14/20 1:00,7\n',
        "03-15-2020.csv": '"Austin, TX",US,3/15/20 1:00,9,"1,204",2,1.0,2.0',
        "03-14-2020 (1).csv": "Texas,US,3/14/20 1:00,100,0,0,1.0,2.0\n",
    }
    for name, lines in files.items():
        Path(scratch, name).write_text(header + lines, newline="")
    expected = {
        ("Texas", "03-14", 5, 5, 1), ("Texas", "03-15", 9, 4, -1),
        ("Bavaria", "03-14", 7, 7, 0), ("Bavaria", "03-15", 0, -7, 0),
    }
    read = read_report_csv(spark, f"{scratch}/*.csv").withColumn("layout", F.lit("eight"))
    assert {r[0].rsplit("/", 1)[1] for r in read.select("source_file").collect()} == set(files)
    table = spark.createDataFrame([(n, dt.datetime(2020, 4, 1), header + t) for n, t in files.items()], "source_file string, file_modified timestamp_ntz, content string")
    for i, lines in enumerate((read, parse_report_files(table))):
        path = job.run(spark, "csv", None, f"{scratch}/csv{i}", lines=lines)
        csv = panel_of(csv_export.read_exported_deltas(spark, path, keep_id=True))
        docs = panel_of(spark.read.parquet(job.run(spark, "es", None, f"{scratch}/es{i}", lines=lines)))
        for rows in (csv.collect(), docs.collect()):
            assert {(r["state"], r["recordDate"].strftime("%m-%d"), r["confirmed"], r["newConfirmed"], r["newDeaths"]) for r in rows} == expected
        assert [r["reason"] for r in spark.read.parquet(f"{scratch}/csv{i}/quarantine").collect()] == ["bad_file_name"]
