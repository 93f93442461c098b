"""DuckDB SQL stating what named jobs return, used to check them.

Each ``<job>.sql`` holds the final query of one job. A file whose first line is
``-- from: <name>.sql`` selects from the common table expressions defined in that file,
which is prepended. The SQL reads the tables as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_MARKER = "-- from: "


def with_common(common: str, body: str) -> str:
    """``body`` selecting from the common table expressions of ``<common>.sql``."""
    return (_HERE / f"{common}.sql").read_text() + body


def job_sql(name: str) -> str:
    """The full SQL text for job ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    first, _, rest = body.partition("\n")
    if first.startswith(_MARKER):
        prefix = (_HERE / first[len(_MARKER):].strip()).read_text()
        return prefix + rest
    return body


def all_job_sql() -> dict[str, str]:
    """SQL of every job that has a file, by job name."""
    prefixes = {"report_panel", "feed_typed"}
    return {p.stem: job_sql(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.stem not in prefixes}
