"""Known locations behind unknown spellings of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casepanel.operators.panel import LOCATION

#: Names shorter than this have to be equal.
SHORTEST = 5


def comparable(name: Column) -> Column:
    """A name without its case and outer white space, and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def _traces(name: Column) -> Column:
    """The name, and if it is long enough, the name without each one of its characters.

    Two names that differ by one edit share a trace: what is left without the character in question.
    """
    places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    shorter = F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.when(F.length(name) < SHORTEST, F.array(name)).otherwise(F.array_distinct(F.concat(F.array(name), shorter)))


def similar_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """name, other and edits (0 or 1) for all pairs of comparable names at most one edit apart.

    Both tables have a column ``name``. Names with fewer than five characters only fit equal ones.
    """
    traced = names.select("name").distinct().select("name", F.explode(_traces(F.col("name"))).alias("trace"))
    other = others.select(F.col("name").alias("other")).distinct().select("other", F.explode(_traces(F.col("other"))).alias("trace"))
    edits = F.levenshtein("name", "other")
    enough = (edits == 0) | ((edits == 1) & (F.length("name") >= SHORTEST) & (F.length("other") >= SHORTEST))
    return traced.join(other, "trace").select("name", "other").distinct().where(enough).select("name", "other", edits.alias("edits"))


def match_spellings(locations: DataFrame, known: DataFrame) -> DataFrame:
    """For each location (state, country) that isn't known, the known one that is spelled most like it.

    Columns: state, country, known_state, known_country, edits (characters to insert, delete or replace in
    both names together) and candidates (known locations with so few edits). State and country may each differ by one
    edit. Of several candidates the first by country, then state, is named; without any, it is null.
    """
    named = lambda df: df.select(*LOCATION, *[comparable(F.col(c)).alias(f"{c}_name") for c in LOCATION])
    unknown = named(locations.select(*LOCATION).distinct().join(known, LOCATION, "left_anti"))
    ours = named(known.select(*LOCATION).distinct())
    fits = {c: similar_names(unknown.select(F.col(f"{c}_name").alias("name")), ours.select(F.col(f"{c}_name").alias("name"))) for c in LOCATION}
    by = lambda c: fits[c].select(F.col("name").alias(f"{c}_name"), F.col("other").alias(f"{c}_other"), F.col("edits").alias(f"{c}_edits"))
    candidates = (
        unknown.join(by("state"), "state_name").join(by("country"), "country_name")
        .join(ours.toDF("known_state", "known_country", "state_other", "country_other"), ["state_other", "country_other"])
        .groupBy(*LOCATION, (F.col("state_edits") + F.col("country_edits")).alias("edits"))
        .agg(F.count("*").alias("candidates"), F.min(F.struct("known_country", "known_state")).alias("known"))
        .groupBy(*LOCATION)
        .agg(F.min(F.struct("edits", "candidates", "known")).alias("best"))
    )
    return unknown.select(*LOCATION).join(candidates, LOCATION, "left").select(
        *LOCATION, "best.known.known_state", "best.known.known_country", "best.edits", F.coalesce("best.candidates", F.lit(0)).alias("candidates")
    )
