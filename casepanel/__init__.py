"""casepanel: turn messy daily reports of running case totals into clean per-location time series.

The library is a set of DataFrame -> DataFrame functions built from Spark's own column
expressions, grouped by role:

- ``casepanel.sources``: readers for report tables and CSV files, the dashboard feed,
  the census table and exported deltas.
- ``casepanel.functions``: column expressions (place-name resolution, timestamp and
  file-name dates, feed value typing, row ids).
- ``casepanel.operators``: table-level work (cleaning, sums, the dense panel, deltas,
  roll-ups, rankings, validation reports, document merges).
- ``casepanel.sinks``: CSV export and search-index documents.
- ``casepanel.plans``: named jobs that read a folder of tables and return a result.
- ``casepanel.streaming``: incremental versions of the panel over arriving report files.
"""

__version__ = "0.1.0"
