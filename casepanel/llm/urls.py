"""Judging URLs by rules on hosts and paths and by a list of single URLs.

A list of many million entries is too large to send to every task, and most URLs are not on it.
So a blocked Bloom filter of the listed keys, a few bytes for each, first passes the few URLs
that may be listed; an exact join on the keys then removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casepanel.llm import bloom
from casepanel.llm.tables import saved

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
#: Query parameters that name where a visitor came from, not what the page shows.
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, group), F.lit(""))


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return _part(url, 2)


def canonical(url: Column) -> Column:
    """One spelling for the URLs of a page; empty for a text that has no host.

    Scheme, ``www.``, default port, fragment, trailing slashes and tracking parameters go; the
    other parameters are sorted.
    """
    name = F.regexp_replace(host(url), r"^www\.|:(80|443)$", "")
    query = F.array_join(
        F.array_sort(F.filter(F.split(_part(url, 3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))), "&"
    )
    page = F.concat(name, F.regexp_replace(path(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(name == "", F.lit("")).otherwise(page)


def _rule_keys(name: Column, place: Column, lengths: list[int]) -> Column:
    """Every rule that would fit: each ending of the host with each start of the path."""
    labels = F.split(name, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(place)),
        lambda n: F.substring(place, F.lit(1), n),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(F.lit("rule "), h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, host, path, rule and verdict (``allow`` or ``block``) of every row of ``pages``.

    ``rules`` has the columns rule (host and start of path, such as ``example.com/de/``) and
    verdict. A rule fits its host and all subdomains if the URL's path starts with the rule's; the
    longest fitting rule decides, the first in order among equally long ones. ``listed`` has a
    column url of pages to block; it decides where no rule fits. Everything else is allowed, also a
    null URL or one without ``://``. Repeated pages, rules and listed URLs change nothing.
    """
    rules = rules.where(F.col("rule").isNotNull()).select(
        F.concat(F.lit("rule "), "rule").alias("key"), "rule", F.col("verdict").alias("said"),
        F.length(F.regexp_extract("rule", r"(?s)^[^/]*(.*)", 1)).alias("path_length"),
    )
    # One number for each length that a rule's path has.
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect()) or [0]
    single = listed.select(F.concat(F.lit("url "), canonical(F.col("url"))).alias("key")).where(F.col("key") != "url ").distinct()
    entries = saved(
        rules.select("key", "rule", "said").distinct().unionByName(
            single.select("key", F.lit(None).cast("string").alias("rule"), F.lit("block").alias("said"))
        ),
        "entries",
    )
    found = pages.select(F.col(id_col), F.col(url_col).alias("__url"))
    names = found.select("__url").where(F.col("__url").contains("://")).distinct()
    keys = names.select(
        "__url",
        F.explode(
            F.array_append(
                _rule_keys(host(F.col("__url")), path(F.col("__url")), lengths),
                F.concat(F.lit("url "), canonical(F.col("__url"))),
            )
        ).alias("key"),
    )
    hits = bloom.possible(keys, F.col("key"), bloom.build(entries, F.col("key"))).join(entries, "key")
    # The smallest of: rules before listed URLs, longer before shorter, then by name.
    best = hits.groupBy("__url").agg(
        F.min(F.struct(F.col("rule").isNull(), -F.length("rule"), "rule", "said")).alias("best")
    )
    return found.join(best, "__url", "left").select(
        F.col(id_col),
        host(F.col("__url")).alias("host"),
        path(F.col("__url")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.said", F.lit("allow")).alias("verdict"),
    )
