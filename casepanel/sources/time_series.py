"""Reader for time-series files: one line per place, with its running total of one count on every date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casepanel.functions.places import with_location
from casepanel.sources.reports import csv_lines

COUNTS = ["confirmed", "deaths", "recovered"]
#: Province/State, Country/Region, Lat, Long.
_LABELS = 4


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line as text; quotes around a field are removed and doubled ones in it halved."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^,]*)'), F.lit(1))
    return F.transform(found, lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def _header_date(text: Column) -> Column:
    """The date of a header like 1/22/20 or 1/22/2020; null for other text."""
    part = lambda i: F.regexp_extract(text, r"^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})\s*$", i)
    year = F.when(F.length(part(3)) == 2, F.concat(F.lit("20"), part(3))).otherwise(part(3))
    return F.try_to_date(F.concat_ws("-", year, F.lpad(part(1), 2, "0"), F.lpad(part(2), 2, "0")), "yyyy-MM-dd")


def parse_time_series_files(files: DataFrame) -> DataFrame:
    """Report lines, with their location, from whole files held as text: ``source_file``, ``content``.

    The end of a file's name, such as ``_deaths.csv``, tells which count it holds; other files are left out. Every
    line gives a report line for each date of the header, with that count alone. Empty fields are null, and so
    is a count that isn't a whole number. Places are resolved once for each line of a file, before its dates are
    taken apart.
    """
    measure = F.regexp_extract("source_file", r"_(confirmed|deaths|recovered)\.csv$", 1)
    lines = csv_lines(F.col("content"))
    wide = (
        files.select("source_file", measure.alias("measure"), lines.alias("lines"))
        .where(F.col("measure") != "")
        # Once for each file; the next step is once for each line.
        .select("source_file", "measure", "lines", F.transform(csv_fields(F.get("lines", F.lit(0))), _header_date).alias("dates"))
        .select("source_file", "measure", "dates", F.explode(F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1)))).alias("line"))
        .select("source_file", "measure", "dates", csv_fields(F.col("line")).alias("fields"))
    )
    label = lambda i: F.nullif(F.get("fields", F.lit(i)), F.lit(""))
    located = with_location(wide.select("source_file", "measure", "dates", "fields", label(0).alias("province_state"), label(1).alias("country_region")))
    cells = F.arrays_zip(F.slice("dates", _LABELS + 1, F.size("dates")).alias("recordDate"), F.slice("fields", _LABELS + 1, F.size("dates")).alias("count"))
    long = located.select(
        "source_file", "measure", "province_state", "country_region", "state", "country", "county", "rule", "reason", F.inline(cells)
    ).where(F.col("recordDate").isNotNull())
    number = F.col("count").try_cast("int")
    return long.select(
        "source_file", "province_state", "country_region", F.lit(None).cast("string").alias("last_update"),
        *[F.when(F.col("measure") == c, number).alias(c) for c in COUNTS],
        *[F.lit(None).cast("double").alias(c) for c in ("latitude", "longitude")],
        "recordDate", "state", "country", "county", "rule", "reason",
    )
