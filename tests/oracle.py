"""Helpers that run a job's DuckDB SQL over the same parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["daily_reports", "early_reports", "dashboard_feed", "census_population", "index_documents"]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, sql: str, root: str) -> list[str]:
    """Differences between a Spark result and the SQL result (empty when equal)."""
    cols, expected = duckdb_rows(sql, root)
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns {spark_df.columns} != {cols}")
        return problems
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        problems.append(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"missing {missing}; extra {extra}"
        )
    return problems
