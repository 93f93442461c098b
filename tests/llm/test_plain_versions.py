"""URL rules, source mix, languages and benchmark leaks against plain versions, on rows made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from casepanel.llm import contamination, languages, mixing, urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "a.org/": "block"}


def plain_parts(url):
    """Host, path and query of a URL."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", "", ""
    before, _, _ = rest.partition("#")
    page, _, query = before.partition("?")
    host, slash, path = page.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path, query


def plain_page(url):
    host, path, query = plain_parts(url)
    host = host.removeprefix("www.").removesuffix(":80").removesuffix(":443")
    kept = sorted(p for p in query.split("&") if p and not p.startswith("utm_") and p.split("=")[0] not in ("ref", "fbclid", "gclid"))
    return (host, path.rstrip("/"), kept) if host else None


def test_urls_match_a_plain_version(spark):
    rng = random.Random(1)
    hosts = ["net", "x.net", "Example.NET", "www.example.com", "notexample.com", "b.a.org", "ORG", "É.org", "c.com:443", ""]
    paths = ["", "/", "/en/", "/en/1", "/EN/", "/de/2/", "/fr/", "/fr"]
    tails = ["", "?b=2&a=1", "?a=1&utm_source=x&b=2", "#top", "?u=http://net/", "?ref=me#/en/"]
    url = lambda: rng.choice(["http://", "https://", "", "x"] + ["http://"] * 6) + rng.choice(hosts) + rng.choice(paths) + rng.choice(tails)
    pages = [url() for _ in range(600)] + [None, "", "://"]
    listed = [url() for _ in range(40)] + [None]
    on_list = [plain_page(u) for u in listed]
    expected = []
    for i, page in enumerate(pages):
        host, path, _ = plain_parts(page)
        fitting = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fitting, key=len, default=None)
        here = plain_page(page)
        expected.append((i, host, path, rule, RULES[rule] if rule else "block" if here and here in on_list else "allow"))
    found = urls.judge_urls(
        spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"),
        spark.createDataFrame(list(RULES.items()), "rule string, verdict string"),
        spark.createDataFrame([(u,) for u in listed], "url string"),
    )
    assert sorted(map(tuple, found.collect())) == expected
    assert len({row[3:] for row in expected}) == len(RULES) + 2


def plain_targets(sizes, weights, cap):
    """Shares by weight; what is above ``cap`` times a source's size goes to the others until nothing is."""
    targets, open_ = {}, set(sizes)
    while open_:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > cap * sizes[s]}
        targets |= {s: cap * sizes[s] if s in full else level * weights[s] for s in full or open_}
        open_ -= full or open_
    return targets


def plain_tilt(words, target, cap):
    """The tilt at which the documents of a source have ``target`` words, by halving an interval."""
    low, high = -2000.0, 2000.0
    for _ in range(100):
        middle = (low + high) / 2
        over = sum(n * min(cap, math.exp(min(50.0, middle * x))) for x, n in words) > target
        low, high = (low, middle) if over else (middle, high)
    return low


def test_mix_matches_a_plain_version(spark):
    rng = random.Random(2)
    shares = {"a": 40, "b": 900, "c": 300, "d": 20, None: 240}
    sources = [s for s, n in shares.items() for _ in range(n)]
    rows = [(i, s, int(rng.lognormvariate(5, 1.3))) for i, s in enumerate(sources)]
    totals = Counter()
    for _, source, size in rows:
        totals[source] += size
    weights = dict(zip(shares, (5, 2, 1, 5, 2), strict=True))
    targets = plain_targets(totals, weights, 3)

    sizes = spark.createDataFrame(rows, "id long, source string, size long")
    shared = mixing.share_targets(mixing.cyclic_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))))
    assert {r["source"]: r["target"] for r in shared.collect()} == pytest.approx(targets)
    copies = {r["id"]: r["copies"] for r in mixing.mix_sources(sizes, shared).collect()}

    reach = lambda size: (s := 2 ** (math.floor(8 * math.log2(max(size, 1))) / 8)) / (s + 100)
    by_source = defaultdict(list)
    for _, source, size in rows:
        by_source[source].append((reach(size), size))
    tilts = {s: plain_tilt(words, targets[s], 3) for s, words in by_source.items()}
    rates = [min(3.0, math.exp(min(50.0, tilts[source] * reach(size)))) for _, source, size in rows]
    # A few documents of each length are taken once more or less, to make up for rounding.
    rounded = [math.floor(rate + 1e-6) <= copies[i] <= math.ceil(rate - 1e-6) for i, rate in enumerate(rates) if rows[i][2]]
    assert sum(rounded) >= 0.95 * len(rounded)


def plain_ranks(texts, most):
    """Places of the most frequent runs of one to three letters, words being between two blanks.
    Of equally frequent ones, those of three come first, then single letters."""
    counts = Counter()
    for text in texts:
        marked = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        counts.update(c for c in marked if c != " ")
        counts.update(marked[i : i + 2] for i in range(len(marked) - 1))
        counts.update(marked[i : i + 3] for i in range(len(marked) - 2) if marked[i + 1] != " ")
    order = sorted(counts, key=lambda g: (-counts[g], (3, 1, 2).index(len(g)), g.replace(" ", "\0")))
    return {gram: rank for rank, gram in enumerate(order[:most])}


def test_languages_match_a_plain_version(spark):
    rng = random.Random(3)
    parts = {"de": ["sch", "keit", "ung", "ü", "ein"], "en": ["the", "ing", "wh", "tion", "ein"], "fr": ["eau", "que", "oi", "é", "ein"]}
    text = lambda lang: ", ".join("".join(rng.choices(parts[lang], k=rng.randrange(1, 5))) for _ in range(rng.randrange(1, 90)))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(parts) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    most = languages.PROFILE
    profiles = {lang: plain_ranks([t for _, t, own in rows if own == lang], most) for lang in parts}
    found = {r["id"]: r for r in languages.identify_languages(docs, languages.learn_profiles(docs)).collect()}
    for i, text, _ in rows:
        own = plain_ranks([text], most)
        apart = {lang: sum(abs(ranks[g] - at) if g in ranks else most for g, at in own.items()) / len(own) / most for lang, ranks in profiles.items()}
        best = min(sorted(apart), key=apart.get)
        assert (found[i]["lang_pred"], found[i]["score"]) == (best, pytest.approx(1 - apart[best]))


def test_a_text_that_is_all_of_a_profile_has_score_one(spark):
    docs = spark.createDataFrame([(1, "einige Wörter, je nur einmal", "de")], "doc_id long, text string, lang string")
    assert languages.identify_languages(docs, languages.learn_profiles(docs)).first()["score"] == 1


def plain_edits(item, text):
    """The fewest word edits between an item and any part of a text."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (word != other)))
    return min(row)


def test_leaks_match_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(40)}"
    items = [[word() for _ in range(rng.choice([3, 6, 11, 30]))] for _ in range(40)]
    texts = []
    for _ in range(80):
        text = [word() for _ in range(rng.randrange(60))]
        for item in rng.sample(items, 2):
            part = list(item)
            for _ in range(rng.randrange(2 + len(part) // 4)):
                at = rng.randrange(len(part))
                part[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
                part = part or [word()]
            text += part + [word() for _ in range(rng.randrange(9))]
        texts.append(text)
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            if (edits := plain_edits(item, text)) <= len(item) * 20 // 100:
                expected[i, j] = edits
    as_frame = lambda rows, name: spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], f"{name} long, text string")
    found = {(r["id"], r["item_id"]): r["edits"] for r in contamination.find_leaks(as_frame(texts, "doc_id"), as_frame(items, "item_id")).collect()}
    assert found.keys() <= expected.keys() and len(found) >= 0.95 * len(expected)
    assert all(edits >= expected[pair] for pair, edits in found.items())
    assert sum(edits == expected[pair] for pair, edits in found.items()) >= 0.95 * len(found)
