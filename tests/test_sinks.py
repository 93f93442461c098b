"""Sinks: CSV export round trips, bulk documents, index merges and sink selection."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from casepanel.operators import documents
from casepanel.plans import job
from casepanel.sinks import csv_export, search_index

DELTA_SCHEMA = (
    "state string, country string, recordDate date, confirmed int, deaths int, recovered int, "
    "id int, newConfirmed int, newDeaths int, newRecovered int"
)

# Awkward names made up for the test: spaces, commas, quotes, non-ASCII, a line break.
ODD_ROWS = [
    ("  padded  ", "United States", dt.date(2020, 3, 1), 1, 0, 0, 11, 1, 0, 0),
    ("A, TX, B", 'say "hi"', dt.date(2020, 3, 1), 2, 1, 0, 12, 2, 1, 0),
    ("Zürich 東京", "Schweiź", dt.date(2020, 3, 2), 3, 0, 1, 13, 1, -1, 1),
    ("", "line\nbreak", dt.date(2020, 3, 2), 0, 0, 0, 14, -2, 0, 0),
]


def test_csv_round_trip(spark, scratch):
    deltas = spark.createDataFrame(ODD_ROWS, DELTA_SCHEMA)
    path = f"{scratch}/out"
    csv_export.write_deltas_csv(deltas, path, num_files=2)
    back = csv_export.read_exported_deltas(spark, path, keep_id=True)
    assert back.columns == csv_export.EXPORT_COLUMNS
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, csv_export.export_frame(deltas).collect()))
    parts = [p for p in Path(path).glob("part-*.csv")]
    assert len(parts) == 2
    assert all(p.read_text().startswith("state,country,recordDate,totalConfirmed") for p in parts)


def test_a_large_part_file_is_read_in_pieces(spark, scratch):
    path, setting = f"{scratch}/out", "spark.sql.files.maxPartitionBytes"
    csv_export.write_deltas_csv(spark.createDataFrame(ODD_ROWS[:3] * 1000, DELTA_SCHEMA), path, num_files=1)
    spark.conf.set(setting, "20000")
    try:
        back = csv_export.read_exported_deltas(spark, path, keep_id=True)
        assert back.rdd.getNumPartitions() > 5
        assert {(r["id"], r["count"]) for r in back.groupBy("id").count().collect()} == {(11, 1000), (12, 1000), (13, 1000)}
    finally:
        spark.conf.unset(setting)


def test_part_files_stay_small_unless_their_number_is_set(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_export, "MOST_ROWS", 10)
    rows = spark.range(0, 95, 1, 2).selectExpr("id", "'two\nlines' AS name")
    for number, most in ((None, 10), (1, 95)):
        csv_export.write_csv(rows, f"{scratch}/{number}", number)
        sizes = [path.read_text().count("two\nlines") for path in Path(f"{scratch}/{number}").glob("*.csv")]
        assert (max(sizes), sum(sizes)) == (most, 95)


def test_csv_overwrite_keeps_only_second_run(spark, scratch):
    path = f"{scratch}/out"
    csv_export.write_deltas_csv(spark.createDataFrame(ODD_ROWS, DELTA_SCHEMA), path)
    csv_export.write_deltas_csv(spark.createDataFrame(ODD_ROWS[:1], DELTA_SCHEMA), path)
    assert csv_export.read_exported_deltas(spark, path).count() == 1


def test_bulk_documents(spark, scratch):
    docs = documents.shape_documents(spark.createDataFrame(ODD_ROWS, DELTA_SCHEMA))
    path = f"{scratch}/bulk"
    search_index.write_bulk_documents(docs, path)
    lines = [json.loads(x) for p in Path(path).glob("part-*") for x in p.read_text().splitlines()]
    assert len(lines) == len(ODD_ROWS)
    first = next(x for x in lines if x["id"] == 13)
    assert list(first) == documents.DOCUMENT_FIELDS
    assert first["recordDate"] == "2020-03-02" and first["state"] == "Zürich 東京"


def test_published_documents_are_compressed(spark, scratch):
    schema = "source_file string, province_state string, country_region string, last_update string, confirmed int, deaths int, recovered int, latitude double, longitude double"
    lines = spark.createDataFrame([("r/03-01-2020.csv", "Ohio", "US", None, 5, 1, 0, None, None)], schema)
    job.run(spark, "es", None, scratch, lines=lines)
    assert [p.suffix for p in Path(scratch, "bulk").glob("part-*")] == [".gz"]
    assert [r["totalConfirmed"] for r in search_index.read_bulk_documents(spark, f"{scratch}/bulk").collect()] == [5]


def test_upsert_replaces_same_identity_and_keeps_others(spark):
    fields = documents.DOCUMENT_FIELDS
    schema = "id int, recordDate date, state string, country string, totalConfirmed int, newConfirmed int, totalDeaths int, newDeaths int, totalRecovered int, newRecovered int"
    d = dt.date(2020, 3, 1)
    old = spark.createDataFrame(
        [(1, d, "A", "X", 1, 1, 0, 0, 0, 0), (1, d, "A", "X", 1, 1, 0, 0, 0, 0), (2, d, "Gone", "X", 5, 5, 0, 0, 0, 0)], schema
    )
    # Same id as another identity: identity, not id, decides what is replaced.
    new = spark.createDataFrame([(1, d, "A", "X", 3, 3, 0, 0, 0, 0), (2, d, "B", "X", 4, 4, 0, 0, 0, 0)], schema)
    once = documents.upsert_by_identity(old, new)
    got = {(r.state, r.totalConfirmed, r.origin) for r in once.collect()}
    assert got == {("A", 3, "new"), ("B", 4, "new"), ("Gone", 5, "kept")}
    twice = documents.upsert_by_identity(once.select(*fields), new)
    assert sorted(map(tuple, twice.select(*fields).collect())) == sorted(map(tuple, once.select(*fields).collect()))
    changed = documents.changed_documents(old, new)
    assert {(r.state, r.change) for r in changed.collect()} == {("A", "updated"), ("B", "added")}
    assert documents.changed_documents(once.select(*fields), new).count() == 0


@pytest.mark.parametrize("sink", [None, "", "ES", "parquet"])
def test_unknown_sink_writes_nothing(spark, scratch, sink):
    out = f"{scratch}/never"
    with pytest.raises(ValueError):
        job.run(spark, sink, "unused", out)
    assert not Path(out).exists()
