"""Document quality by weak supervision.

Several rules look at each document and object to it, or abstain. No rule is right
always, so instead of asking a document to pass them all, expectation-maximisation estimates
from the votes over the whole corpus how often each rule objects to good and to bad ones, and every document gets the
probability of being good given its votes. Only the counts of the vote patterns, at most two
to the power of the number of rules, leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MARKS = r"[!-/:-@\[-`{-~]+"
WINDOW = 8
#: A document fails outright with fewer words, or with more than this percentage repeated.
LEAST_WORDS, MOST_REPEATED = 20, 30


def words(text: Column) -> Column:
    """The words of a text: runs without white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _with_repeats(split: DataFrame) -> DataFrame:
    """Adds n_repeat_words: how many words lie in a window of eight words that the text has twice.

    Each array is a column of its own, since an expression inside a lambda would be computed
    again for every element. Texts that repeat no window skip the sort.
    """
    windows = F.transform(F.sequence(F.lit(1), F.size("__words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("__words", i, WINDOW)))
    placed = F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    alike = F.filter(
        "__placed",
        lambda x, i: F.coalesce(F.get("__placed", i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("__placed", i + 1)["h"] == x["h"], F.lit(False)),
    )
    covered = F.aggregate(
        F.array_sort(F.transform(alike, lambda x: x["at"])),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, at: F.struct((s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n"), at.alias("last")),
        lambda s: s["n"],
    )
    return (
        split.withColumn("__windows", F.when(F.size("__words") > WINDOW, windows))
        .withColumn("__placed", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), placed))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("bigint")))
    )


def _count(text: Column, chars: str) -> Column:
    """How many characters of a text belong to runs of ``chars``."""
    return F.length(text) - F.length(F.regexp_replace(text, chars, ""))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the counts that the rules look at, over whole texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col), text.alias("__text"), words(F.col(text_col)).alias("__words"))
    split = _with_repeats(split).withColumn("__lines", F.filter(F.split("__text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    return split.select(
        F.col(id_col),
        F.size("__words").cast("bigint").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("bigint").alias("word_chars"),
        _count(F.col("__text"), f"[{SYMBOLS}]+").cast("bigint").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("__lines").cast("bigint").alias("n_lines"),
        F.size(F.array_distinct("__words")).cast("bigint").alias("n_distinct_words"),
        _count(F.col("__text"), "[A-Z]+").cast("bigint").alias("n_capitals"),
        _count(F.col("__text"), MARKS).cast("bigint").alias("n_marks"),
    )


def base_failed() -> Column:
    """Too short to judge, or mostly repeating itself."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def rules() -> dict[str, Column]:
    """Each rule's vote on a document's measures: -1 for bad, or 0 to abstain.

    A rule that sees nothing wrong abstains: a text without odd symbols may still be bad. Every
    common kind of junk is seen by two rules or more, which is how their accuracies can be told.
    """
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    bad = {
        "short": F.col("n_words") < LEAST_WORDS,
        "symbols": F.col("n_symbols") > 0.2 * n,
        "marks": F.col("n_marks") > 0.08 * chars,
        "capitals": F.col("n_capitals") > 0.3 * chars,
        "repeated_lines": F.col("n_dup_lines") > 0.3 * F.col("n_lines"),
        "repeated_words": F.col("n_repeat_words") > 0.2 * n,
        "variety": (n >= 50) & (F.col("n_distinct_words") < 0.25 * n),
    }
    return {name: F.when(seen, -1).otherwise(0) for name, seen in bad.items()}


@dataclass(frozen=True)
class VoteModel:
    """What expectation-maximisation learned: the share of good documents, and how often each rule
    objects to a good and to a bad one."""

    prior: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def weights(self) -> tuple[float, list[float]]:
        """The log odds of a good document without objections, and what each objection adds."""
        rates = list(zip(self.on_good, self.on_bad, strict=True))
        silent = log(self.prior / (1 - self.prior)) + sum(log((1 - g) / (1 - b)) for g, b in rates)
        return silent, [log(g / b) - log((1 - g) / (1 - b)) for g, b in rates]

    def probability(self, votes: list[Column]) -> Column:
        """The posterior probability of a good document, as a column."""
        total, each = self.weights()
        odds = F.lit(total)
        for vote, weight in zip(votes, each, strict=True):
            odds = odds + F.when(vote < 0, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: list[tuple[list[int], int]], rounds: int = 200) -> VoteModel:
    """Expectation-maximisation over (votes, number of documents), each pattern once.

    It starts from rules that object to half of the bad documents and to two in a hundred good
    ones, which also fixes which of the two classes is the good one. The start counts as a
    hundred more documents, so that few documents move it little; without any it is the result.
    """
    k = len(patterns[0][0]) if patterns else len(rules())
    model = start = VoteModel(0.8, (0.02,) * k, (0.5,) * k)
    for _ in range(rounds if patterns else 0):
        silent, each = model.weights()
        good, bad = 100 * start.prior, 100 * (1 - start.prior)
        on_good, on_bad = [good * x for x in start.on_good], [bad * x for x in start.on_bad]
        for votes, n in patterns:
            odds = silent + sum(w for v, w in zip(votes, each, strict=True) if v < 0)
            p = 1 / (1 + exp(-max(-500.0, min(500.0, odds))))
            good, bad = good + n * p, bad + n * (1 - p)
            for i, v in enumerate(votes):
                if v < 0:
                    on_good[i] += n * p
                    on_bad[i] += n * (1 - p)
        new = VoteModel(good / (good + bad), tuple(x / good for x in on_good), tuple(x / bad for x in on_bad))
        if abs(new.prior - model.prior) < 1e-9:
            return new
        model = new
    return model


def judge_quality(measured: DataFrame) -> DataFrame:
    """The table of :func:`measures` with base_failed, quality (0 to 1) and kept.

    A document is kept unless it fails outright or is more likely bad than good. An empty text has
    no words and fails. ``measured`` is read twice: once for the votes, once for the result.
    """
    votes = rules()
    patterns = measured.select(F.array(*votes.values()).alias("votes")).groupBy("votes").count().collect()
    model = fit_votes(sorted((list(r["votes"]), r["count"]) for r in patterns))
    return (
        measured.withColumn("base_failed", base_failed())
        .withColumn("quality", model.probability(list(votes.values())))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )
