r"""Finding credentials in a corpus, and telling live ones from examples.

Three patterns find text that is a credential by its form. A fourth finds any long run of mixed
letters and digits, which may as well be a checksum or an identifier that everyone copies. The
corpus settles it: a value that many owners have, or that stands in many different places, is
public; one that belongs to a single owner looks live. Only hashes of the values are gathered.

A text can hold any number of credentials: its matches become rows, and windows over them find where each
one lies and what it overlaps, so the work grows with the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepanel.llm.tables import saved


@dataclass(frozen=True)
class Kind:
    """A pattern; the group that is the credential itself; how long that must be."""

    name: str
    pattern: str
    group: int
    least: int


KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Kind("hex", r"[0-9a-f]{32,}", 0, 32),
    Kind("key", r"[A-Za-z0-9_-]{20,}", 0, 20),
)
#: The last kind is loose: only the corpus tells whether a match is a credential.
_LOOSE = len(KINDS) - 1
#: Letters and digits that change places at least twice; words with a number at the end don't.
_MIXED = r"[0-9][A-Za-z_-]+[0-9]+[A-Za-z]"
#: A value in the documents of so many owners is a public example.
PUBLIC_OWNERS = 3
#: So is one that stands after so many different texts. Near copies of a document have the same text there.
PUBLIC_PLACES = 20
#: Characters before a value that tell one place from another.
_BEFORE = 40
#: Characters of the blocks from which masked texts are put together.
_BLOCK = 1024


def _matches(text: Column, order: int, kind: Kind) -> Column:
    """An array with each match of a kind in the text: gap (characters since the match before), length, place
    (hash of the text right before it) and hash (of the value; null if that is no candidate).

    Text is piece, match, piece, ..., piece, so the pieces between the matches give the gaps.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = found if kind.group == 0 else F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("piece"), found.alias("found"), values.alias("value"))

    def match(part: Column, at: Column) -> Column:
        candidate = F.length(part["value"]) >= kind.least
        if order == _LOOSE:
            candidate &= part["value"].rlike(_MIXED)
        return F.struct(
            F.lit(order).alias("kind"), at.alias("at"), F.length(part["piece"]).alias("gap"), F.length(part["found"]).alias("length"),
            F.xxhash64(F.lower(F.right(part["piece"], F.lit(_BEFORE)))).alias("place"), F.when(candidate, F.sha2(part["value"], 256)).alias("hash"),
        )

    # Few texts have a match; only those are taken apart.
    return F.coalesce(F.when(text.rlike(kind.pattern), F.transform(parts, match)), F.array())


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """id, owner, row, kind, start, end, place and hash of every match that may be a credential.

    ``row`` tells rows with the same id apart. A loose match that touches one of the other kinds is left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Written before anything is filtered: a text is searched once, and what is written has no credential in it.
    rows = docs.select(F.col(id_col).alias("id"), F.col(owner_col).alias("owner"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    every = F.concat(*[_matches(F.col("text"), order, kind) for order, kind in enumerate(KINDS)])
    matches = saved(rows.select("id", "owner", "row", F.inline(every)), "matches").where(F.col("length").isNotNull())
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("at")).cast("int")
    placed = matches.withColumn("end", end).where(F.col("hash").isNotNull()).withColumn("start", F.col("end") - F.col("length"))
    sure, onwards = F.col("kind") < _LOOSE, Window.partitionBy("row")
    reached = F.max(F.when(sure, F.col("end"))).over(onwards.orderBy("start"))
    ahead = F.min(F.when(sure, F.col("start"))).over(onwards.orderBy(F.desc("start")))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(ahead, F.col("end")) >= F.col("end"))
    return placed.withColumn("free", free).where(sure | F.col("free")).select("id", "owner", "row", "kind", "start", "end", "place", "hash")


def ownership(found: DataFrame) -> DataFrame:
    """For each candidate's hash: how many owners have it, and in how many different places it stands.

    Equal combinations are counted once before they are dealt out, so a value that is copied everywhere
    arrives counted.
    """
    return found.groupBy("hash").agg(F.count_distinct(F.struct("owner")).alias("owners"), F.count_distinct("place").alias("places"))


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
    public_owners: int = PUBLIC_OWNERS, public_places: int = PUBLIC_PLACES,
) -> DataFrame:
    """``id_col`` and spans of every row: an array of start, end (in characters, end exclusive), kind,
    public and after, by start and then kind.

    A match of the first three kinds is always reported; a long run only where its value isn't public, which
    it is with ``public_owners`` owners or in ``public_places`` places. ``public`` tells for each span
    whether it is. ``after`` is where the text begins that no earlier span covers.

    A null owner is an owner like any other, a null text has no spans, and of rows with the same id each
    has the spans of all. Texts can have any length and any number of credentials.
    """
    found = saved(candidates(docs, id_col, text_col, owner_col), "candidates")
    # The owners of each value are written, so that a value that everyone copies can be split in the join.
    public = (F.col("owners") >= public_owners) | (F.col("places") >= public_places)
    told = found.join(saved(ownership(found), "owners"), "hash").withColumn("public", public).where((F.col("kind") < _LOOSE) | ~F.col("public"))
    told = told.select("id", "start", "end", "kind", "public").distinct()
    earlier = Window.partitionBy("id").orderBy("start", "kind", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        told.withColumn("after", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy(F.col("id").alias("__id"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "public", "after"))).alias("__told"))
    )
    names = F.array(*[F.lit(k.name) for k in KINDS])
    named = F.transform(
        F.coalesce("__told", F.array()),
        lambda s: F.struct(s["start"], s["end"], F.get(names, s["kind"]).alias("kind"), s["public"], s["after"]),
    )
    return docs.select(F.col(id_col)).join(spans, F.col(id_col).eqNullSafe(F.col("__id")), "left").select(id_col, named.alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span of :func:`scan_secrets` replaced by ``<secret>``, or ``<example secret>`` where
    it is public.

    Overlapping spans are masked as one. What lies between them is read from blocks of the text, as finding a
    place in the whole text takes longer the further on it is.
    """
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))

    def write(known: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / _BLOCK).cast("int")
            some = F.slice(known["blocks"], first + 1, F.floor((end - 1) / _BLOCK).cast("int") - first + 1)
            return F.when(end > start, F.substring(F.array_join(some, ""), start - first * _BLOCK + 1, end - start)).otherwise("")

        masked = F.transform(
            spans,
            lambda s: F.when(s["start"] < s["after"], "").otherwise(
                F.concat(between(s["after"], s["start"]), F.when(s["public"], "<example secret>").otherwise("<secret>"))
            ),
        )
        last = F.element_at(spans, -1)
        return F.concat(F.array_join(masked, ""), between(F.greatest(last["after"], last["end"]), known["length"]))

    # The blocks are an element of an array of one, so that they are cut once and not for every span.
    whole = F.transform(F.array(F.struct(blocks.alias("blocks"), F.length(text).alias("length"))), write)
    return F.when(F.size(spans) > 0, F.get(whole, 0)).otherwise(text)
