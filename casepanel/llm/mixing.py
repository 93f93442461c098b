"""Mixing sources to target weights by entropy balancing.

The mix should hold a given number of words of every source and otherwise change the corpus as
little as possible. Each document gets a rate, the number of times it is wanted. Among all rates
that meet a source's target, the ones closest to 1 in relative entropy have the form
``min(CAP, exp(tilt * x))``, where x grows with the document's length from 0 towards 1: changing a
document costs ``DOCUMENT_WORDS`` words and its own, so long documents, which move the total most
for their cost, move furthest. The tilt is the only unknown, the root of the convex dual's
derivative, which Newton's method finds for all sources at once, each in its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepanel.llm.tables import saved

#: No document is taken more often.
CAP = 3
DOCUMENT_WORDS = 100
#: Documents are summed by length classes, so many for each doubling.
_CLASSES = 8
#: A source is never thinned out further.
_LEAST_RATE = 1e-9
#: Of each source and length class, so many documents may take up what rounding leaves.
_SPARE = 4


def count_words(text: Column) -> Column:
    """Runs without white space; a null text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def share_targets(sizes: DataFrame, cap: int = CAP) -> DataFrame:
    """A target for every source so that the targets together are as many words as the sources.

    ``sizes`` has source, source_size and weight. Each target is the same multiple of its weight,
    but at most ``cap`` times its source; what a source can't take, the others share. In order of
    how soon they are full, all sources before some point are, and the multiple that is left
    for the rest is largest there. One row for each source passes through one window.
    """
    room = F.lit(cap) * F.col("source_size")
    before = Window.orderBy(room / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        sizes.withColumn("__level", level)
        .withColumn("__level", F.max("__level").over(everything))
        .withColumn("target", F.least(room.cast("double"), F.col("weight") * F.col("__level")))
        .drop("__level")
    )


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``sizes`` with a weight: the given ones over and over, sources by code point and null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*[F.lit(w) for w in weights]), place % len(weights)))


def _length_class(size: Column) -> Column:
    return F.floor(_CLASSES * F.log2(F.greatest(size, F.lit(1)))).cast("int")


def _reach(length_class: Column) -> Column:
    """x of a document, from its length class."""
    size = F.pow(F.lit(2.0), length_class / F.lit(_CLASSES))
    return size / (size + DOCUMENT_WORDS)


def _tilts(by_class: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """``targets`` with each source's tilt.

    ``by_class`` has the words of each source and length class, a few hundred numbers a source,
    which are kept in an array of the source's row. A Newton step that leaves the interval known
    to hold the root is replaced by its middle. At first that reaches from where even the shortest
    documents have no higher rate than the target asks for to where they have the highest.
    """
    classes = F.collect_list(F.struct(_reach(F.col("length_class")).alias("x"), F.col("words").cast("double").alias("words")))
    # In order, so that a new run adds the same numbers in the same way.
    sums = by_class.groupBy(F.col("source").alias("__of")).agg(F.array_sort(classes).alias("classes"))

    def step(s: Column, _: Column) -> Column:
        total = F.aggregate(
            "classes",
            F.struct(F.lit(0.0).alias("f"), F.lit(0.0).alias("slope")),
            lambda t, c: F.struct(
                (t["f"] + c["words"] * F.least(F.lit(float(cap)), F.exp(s["tilt"] * c["x"]))).alias("f"),
                (t["slope"] + F.when(F.exp(s["tilt"] * c["x"]) < cap, c["words"] * c["x"] * F.exp(s["tilt"] * c["x"])).otherwise(0.0)).alias("slope"),
            ),
            lambda t: F.struct((t["f"] - F.col("target")).alias("over"), t["slope"].alias("slope"), s["tilt"].alias("tilt"), s["low"].alias("low"), s["high"].alias("high")),
        )
        # The lambda binds the sums, which would be computed again wherever they are used.
        return F.aggregate(
            F.array(total),
            s,
            lambda _s, t: _next(t),
        )

    def _next(t: Column) -> Column:
        low = F.when(t["over"] < 0, t["tilt"]).otherwise(t["low"])
        high = F.when(t["over"] < 0, t["high"]).otherwise(t["tilt"])
        newton = t["tilt"] - t["over"] / F.greatest(t["slope"], F.lit(1e-9))
        return F.struct(
            F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("tilt"), low.alias("low"), high.alias("high")
        )

    shortest = F.array_min("classes")["x"]
    wanted = F.greatest(F.try_divide(F.col("target"), F.col("source_size")), F.lit(_LEAST_RATE))
    start = F.struct(
        F.lit(0.0).alias("tilt"), F.least(F.lit(0.0), F.log(wanted) / shortest).alias("low"), (F.log(F.lit(float(cap))) / shortest).alias("high")
    )
    tilt = F.aggregate(F.sequence(F.lit(1), F.lit(60)), start, step, lambda s: s["tilt"])
    return targets.join(sums, F.col("source").eqNullSafe(F.col("__of")), "left").withColumn("tilt", tilt).drop("classes", "__of")


def _repairs(rounded: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """Documents to take once more or once less, so that rounding leaves almost nothing over.

    Of every source and length class a few documents stand by; from the longest to the shortest,
    each is used if its words fit into what is left.
    """
    taken = rounded.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
    gaps = taken.select(F.col("source").alias("__of"), "taken").join(targets, F.col("source").eqNullSafe(F.col("__of"))).select("__of", (F.col("target") - F.col("taken")).alias("gap"))
    usable = F.when(F.col("gap") > 0, F.col("copies") < cap).otherwise(F.col("copies") > 0)
    first = Window.partitionBy("source", "length_class").orderBy(F.xxhash64("id"), "id")
    spare = (
        rounded.where((F.col("size") > 0) & F.col("id").isNotNull())
        .join(gaps, F.col("source").eqNullSafe(F.col("__of")))
        .where(usable & (F.col("size") <= F.abs("gap")))
        .withColumn("__rank", F.row_number().over(first))
        .where(F.col("__rank") <= _SPARE)
    )
    chosen = F.aggregate(
        F.reverse(F.array_sort("spare")),
        F.struct(F.col("gap").alias("left"), F.array().cast("array<bigint>").alias("ids")),
        lambda s, d: F.when(
            d["size"] <= F.abs(s["left"]),
            F.struct((s["left"] - F.signum("gap") * d["size"]).alias("left"), F.array_append(s["ids"], d["id"]).alias("ids")),
        ).otherwise(s),
        lambda s: s["ids"],
    )
    lists = spare.groupBy("__of", "gap").agg(F.collect_set(F.struct("size", "id")).alias("spare"))
    return lists.select(F.explode(chosen).alias("__id"), F.signum("gap").cast("int").alias("change")).groupBy("__id").agg(F.first("change").alias("change"))


def mix_sources(sizes: DataFrame, targets: DataFrame, cap: int = CAP) -> DataFrame:
    """id, source, size, source_size, target and copies of every row of ``sizes``.

    ``sizes`` has id (bigint), source and size in words; ``targets`` has source, source_size and
    target, one row for each source, null included. Rates are rounded up or down by a hash of the
    id, so that a new run gives the same result. A document without words changes no total and is taken
    once. Rows that share an id are rounded alike.
    """
    sizes = sizes.withColumn("length_class", _length_class(F.col("size")))
    by_class = sizes.groupBy("source", "length_class").agg(F.sum("size").alias("words"))
    tilts = saved(_tilts(by_class, targets, cap), "tilts")
    chance = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    rate = F.least(F.lit(float(cap)), F.exp(F.col("tilt") * _reach(F.col("length_class"))))
    rounded = sizes.join(
        tilts.withColumnRenamed("source", "__of"), F.col("source").eqNullSafe(F.col("__of"))
    ).withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(F.floor(rate + chance)).cast("int")).withColumn(
        "copies", F.least("copies", F.lit(cap))
    ).drop("__of", "tilt", "weight")
    rounded = saved(rounded, "copies")
    repairs = _repairs(rounded.select("id", "source", "size", "length_class", "copies"), targets, cap)
    return rounded.join(repairs, F.col("id") == F.col("__id"), "left").select(
        "id", "source", "size", "source_size", "target", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies")
    )
