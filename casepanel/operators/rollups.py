"""Reports over the panel: per-location summaries, roll-ups to countries and the world,
calendar buckets and rankings.

Per-location summaries read the one-row-per-location summary of the sparse sums, so they
never materialise the dense panel. Roll-ups to coarser keys aggregate with partial aggregation before
their shuffle, so a key holding many locations is pre-summed on every map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepanel.functions.dates import month_start, week_start
from casepanel.functions.values import checked_int
from casepanel.operators.panel import COUNTS, KEY, LOCATION, NEW, dates_literal, panel_rows, with_date_index

NEW_COLS = list(NEW.values())


def distinct_locations(sums: DataFrame) -> DataFrame:
    """Each reporting location with its first and last report date, the number of report
    dates it has lines on and its line count."""
    return sums.groupBy(*LOCATION).agg(
        F.min("recordDate").alias("first_date"),
        F.max("recordDate").alias("last_date"),
        F.count(F.lit(1)).alias("report_dates"),
        F.sum("lines").alias("lines"),
    )


def distinct_dates(classified: DataFrame) -> DataFrame:
    """Each report date with kept lines: its line count, reporting locations and files.

    Kept lines are counted with conditional aggregates over all classified lines rather
    than filtered first, so the cleaning expressions are not evaluated again in the scan.
    """
    kept = F.col("reason").isNull()
    return (
        classified.groupBy("recordDate")
        .agg(
            F.count_if(kept).alias("lines"),
            F.count_distinct(F.when(kept, F.struct("state", "country"))).alias("locations"),
            F.count_distinct(F.when(kept, F.col("source_file"))).alias("files"),
        )
        .where(F.col("lines") > 0)
    )


def country_daily_totals(sums: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Totals and changes per country and report date, summed over its locations.

    Every location is on every report date of the panel, so a country's total on a date
    is the sum of its sparse sums that date and its change is the difference from the
    previous report date. The series are therefore built at country level from the sparse
    sums (countries x dates rows), never from the dense location panel.
    """
    per_country = sums.groupBy("country", "recordDate").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.sum("lines").alias("lines")
    )
    series = panel_rows(per_country, dates, keys=["country"], narrow=False)
    locations = sums.groupBy("country").agg(
        F.count_distinct("state").alias("locations")
    )
    return series.join(locations, "country").select(
        "country", "recordDate", *COUNTS, *NEW_COLS, "locations"
    )


def global_daily_totals(sums: DataFrame, dates: list[dt.date]) -> DataFrame:
    """World totals and changes per report date, with the number of locations reporting.

    Built from the sparse sums: one series over the report dates (bounded by the calendar).
    """
    per_date = sums.groupBy("recordDate").agg(
        *[F.sum(c).alias(c) for c in COUNTS],
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("reporting"),
    )
    series = panel_rows(per_date.drop("reporting"), dates, keys=[], narrow=False)
    return series.join(per_date.select("recordDate", "reporting"), "recordDate", "left").select(
        "recordDate",
        *COUNTS,
        *NEW_COLS,
        F.coalesce("reporting", F.lit(0).cast("bigint")).alias("reporting"),
    )


def report_weeks(dates: list[dt.date]) -> dict[dt.date, list[dt.date]]:
    """Report dates grouped by the Sunday starting their week (bounded by the calendar)."""
    weeks: dict[dt.date, list[dt.date]] = {}
    for day in dates:
        weeks.setdefault(day - dt.timedelta(days=(day.weekday() + 1) % 7), []).append(day)
    return weeks


def weekly_new_by_location(sums: DataFrame, dates: list[dt.date]) -> DataFrame:
    """New counts per location and Sunday-started week, with the week's closing total.

    The daily changes of a week add up to the total on the week's last report date minus
    the total on the previous week's last report date (0 where the location has no line
    that date). So each location's week-closing totals are taken from the sparse sums and
    the weekly series is built at location x week level, without the daily dense panel.
    """
    weeks = report_weeks(dates)
    week_end = F.create_map(*[F.lit(x) for w, ds in weeks.items() for x in (w, max(ds))])
    n_dates = F.create_map(*[F.lit(x) for w, ds in weeks.items() for x in (w, len(ds))])
    start = week_start(F.col("recordDate"))
    closing = F.col("recordDate") == F.element_at(week_end, start)
    zero = F.lit(0).cast("bigint")
    per_week = sums.groupBy(*LOCATION, start.alias("recordDate")).agg(
        *[F.coalesce(F.sum(F.when(closing, F.col(c))), zero).alias(c) for c in COUNTS],
        F.sum("lines").alias("lines"),
    )
    series = panel_rows(per_week, sorted(weeks), keys=LOCATION, narrow=False)
    return series.select(
        *LOCATION,
        F.col("recordDate").alias("week_start"),
        *[F.col(n).alias(f"new_{c}") for c, n in NEW.items()],
        checked_int(F.col("confirmed"), "confirmed").alias("end_confirmed"),
        F.element_at(n_dates, F.col("recordDate")).cast("int").alias("report_dates"),
    )


def monthly_new_by_country(country_totals: DataFrame) -> DataFrame:
    """New counts per country and month, with totals on the month's last report date."""
    return (
        country_totals.withColumn("month_start", month_start(F.col("recordDate")))
        .groupBy("country", "month_start")
        .agg(
            *[F.sum(n).alias(f"new_{c}") for c, n in NEW.items()],
            F.max_by("confirmed", "recordDate").alias("end_confirmed"),
            F.max_by("deaths", "recordDate").alias("end_deaths"),
        )
    )


def _latest_int(c: str) -> Column:
    return checked_int(F.col(f"latest_{c}"), c)


def first_case_date(summary: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per location: the first report date with confirmed cases and the latest totals."""
    return summary.select(
        *LOCATION,
        F.col("first_case_date").alias("first_date"),
        checked_int(F.col("first_case_confirmed"), "confirmed").alias("first_confirmed"),
        F.lit(dates[-1] if dates else None).cast("date").alias("latest_date"),
        _latest_int("confirmed").alias("latest_confirmed"),
        _latest_int("deaths").alias("latest_deaths"),
    )


def latest_totals_per_location(summary: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per location: its row on the latest report date and its last reported date."""
    return summary.select(
        *LOCATION,
        F.lit(dates[-1] if dates else None).cast("date").alias("recordDate"),
        *[_latest_int(c).alias(c) for c in COUNTS],
        checked_int(
            F.col("latest_confirmed") - F.col("before_latest_confirmed"), "newConfirmed"
        ).alias("newConfirmed"),
        "last_reported",
        checked_int(F.col("last_reported_confirmed"), "confirmed").alias("last_reported_confirmed"),
    )


def zero_filled_cells(summary: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per location: report dates, zero-filled dates, those inside its reporting span, and
    its first and last reported dates."""
    days = dates_literal(dates)
    span = F.array_position(days, F.col("last_reported")) - F.array_position(
        days, F.col("first_reported")
    ) + 1
    total = F.lit(len(dates)).cast("bigint")
    return summary.select(
        *LOCATION,
        total.alias("report_dates"),
        (total - F.col("reported_dates")).alias("filled_dates"),
        (span - F.col("reported_dates")).cast("bigint").alias("inner_filled"),
        "first_reported",
        "last_reported",
    )


def negative_revisions(sums: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Panel rows with a negative change, flagged as zero-filled or following a gap.

    Rows that are neither are downward revisions reported by the source. A change can be
    negative only on a date the location reported (a revision, or a total lower than the
    zero before it cannot happen) or on the first zero-filled date after one, so at most
    two candidate rows per observation are formed; the dense panel is never expanded.
    """
    n = len(dates)
    days = dates_literal(dates)
    w = Window.partitionBy(*LOCATION).orderBy("idx")
    indexed = with_date_index(sums, dates)
    nb = indexed.select(
        *LOCATION,
        "idx",
        *[checked_int(F.col(c), c).alias(c) for c in COUNTS],
        F.lag("idx", 1, 0).over(w).alias("prev_idx"),
        F.lead("idx", 1, n + 1).over(w).alias("next_idx"),
        *[F.lag(c, 1, 0).over(w).alias(f"prev_{c}") for c in COUNTS],
    )
    i, p = F.col("idx"), F.col("prev_idx")
    adjacent = (p > 0) & (p == i - 1)

    def candidate(
        day: Column, totals: list[Column], changes: list[Column], filled: bool, after_gap: Column
    ) -> Column:
        return F.struct(
            F.element_at(days, day).alias("recordDate"),
            *[t.alias(c) for t, c in zip(totals, COUNTS)],
            *[checked_int(x, NEW[c]).alias(NEW[c]) for x, c in zip(changes, COUNTS)],
            F.lit(filled).alias("filled"),
            after_gap.alias("after_gap"),
        )

    zero = F.lit(0).cast("bigint")
    on_date = candidate(
        i,
        [F.col(c) for c in COUNTS],
        [F.col(c).cast("bigint") - F.when(adjacent, F.col(f"prev_{c}")).otherwise(zero) for c in COUNTS],
        False,
        (i > 1) & ~adjacent,
    )
    after = candidate(
        i + 1,
        [F.lit(0) for _ in COUNTS],
        [-F.col(c).cast("bigint") for c in COUNTS],
        True,
        F.lit(False),
    )
    candidates = F.array(on_date, F.when(F.col("next_idx") > i + 1, after))
    rows = nb.select(*LOCATION, F.explode(candidates).alias("row")).where(F.col("row").isNotNull())
    negative = (
        (F.col("newConfirmed") < 0) | (F.col("newDeaths") < 0) | (F.col("newRecovered") < 0)
    )
    return rows.select(*LOCATION, "row.*").where(negative).select(
        *KEY, *COUNTS, *NEW_COLS, "filled", "after_gap"
    )


def top_locations_latest(summary: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` locations with the highest confirmed total on the latest report date.

    Ties: deaths descending, then country and state ascending. A distributed top-k: each
    task keeps its best ``k`` rows before the final merge.
    """
    rows = summary.select(
        *LOCATION,
        *[_latest_int(c).alias(c) for c in COUNTS],
        checked_int(
            F.col("latest_confirmed") - F.col("before_latest_confirmed"), "newConfirmed"
        ).alias("newConfirmed"),
    )
    order = [F.desc("confirmed"), F.desc("deaths"), F.asc("country"), F.asc("state")]
    top = rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *LOCATION,
        *COUNTS,
        "newConfirmed",
    )


def top_new_cases_per_date(rows: DataFrame, k: int = 10) -> DataFrame:
    """For each report date, the ``k`` locations with the most new confirmed cases.

    Ties: confirmed descending, then country and state ascending. The rank filter lets
    Spark keep only the best ``k`` rows per date on each task before the shuffle by date.
    """
    w = Window.partitionBy("recordDate").orderBy(
        F.desc("newConfirmed"), F.desc("confirmed"), F.asc("country"), F.asc("state")
    )
    return (
        rows.select("recordDate", *LOCATION, "newConfirmed", "confirmed", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("recordDate", F.col("rank").cast("int").alias("rank"), *LOCATION, "newConfirmed", "confirmed")
    )


def state_per_capita_latest(summary: DataFrame, census: DataFrame) -> DataFrame:
    """Cases and deaths per 100,000 residents for US states on the latest report date.

    Only states whose name equals a state row of the census table are kept. The census
    side is a fixed 50-odd-row dimension; the planner broadcasts it by its measured size.
    """
    us = summary.where(F.col("country") == "United States").select(
        "state", _latest_int("confirmed").alias("confirmed"), _latest_int("deaths").alias("deaths")
    )
    states = census.where(F.col("sumlev") == "040").select(
        F.col("name").alias("state"), F.col("popestimate2019").cast("bigint").alias("population")
    ).dropDuplicates(["state"])
    joined = us.join(states, "state")
    pop = F.col("population").cast("double")
    return joined.select(
        "state",
        "confirmed",
        "deaths",
        "population",
        (F.lit(100000.0) * F.col("confirmed") / pop).alias("cases_per_100k"),
        (F.lit(100000.0) * F.col("deaths") / pop).alias("deaths_per_100k"),
        (F.lit(100.0) * F.col("confirmed") / pop).alias("pct_of_population"),
    )


def missing_report_dates(sums: DataFrame) -> DataFrame:
    """Calendar days inside the reporting span without any kept line, each with the nearest
    report dates before and after it and the number of days between those two.

    Works on the distinct report dates, whose number is bounded by the calendar, so the
    ordered window over them is small whatever the data volume.
    """
    days = sums.select("recordDate").distinct()
    nxt = F.lead("recordDate").over(Window.orderBy("recordDate"))
    gaps = days.select(F.col("recordDate").alias("previous_date"), nxt.alias("next_date")).where(
        F.datediff("next_date", "previous_date") > 1
    )
    return gaps.select(
        F.explode(
            F.sequence(F.date_add("previous_date", 1), F.date_sub("next_date", 1))
        ).alias("day"),
        "previous_date",
        "next_date",
        F.datediff("next_date", "previous_date").alias("gap_days"),
    )
