"""The audits of sources and of filters, against plain Python over all pairs and all orders."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from casepanel.llm.divergence import source_divergence
from casepanel.llm.filters import FILTERS, audit_orders, judge_texts

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with nulls, repeated rows, copies and one long text."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 4))) for _ in range(60)] + ["Big", "$5", "NASA", "漢字"]
    made = [
        (i, rng.choice([None, "", " ".join(rng.choices(words, k=rng.choice([3, 40, 250])))]), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None, ""]))
        for i in range(150)
    ]
    made += [(200 + i, made[i % 7][1], "en", "a") for i in range(40)]
    return [*made, made[5], made[5], (300, "word and words " * 40_000, "en", "b"), (301, "lone", "fr", "a"), (302, None, "fr", "b")]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def share(n, words, terms):
    return 1 + 10**9 * (n + 1) // (words + terms)


def plain_divergence(rows, top):
    found, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        own = Counter(map(lower, TERM.findall(text or "")))
        found[lang or "", source or ""].update(own)
        documents[lang or ""].update(own.keys())
    out = {}
    for lang, source in found:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        by_source = {s: c for (l, s), c in found.items() if l == lang}
        p = {s: {t: share(c[t], sum(c[u] for u in kept), len(kept)) for t in kept} for s, c in by_source.items()}
        whole = sum(by_source.values(), Counter())
        q = {t: share(whole[t], sum(whole[u] for u in kept), len(kept)) for t in kept}
        apart = lambda a, b: (a - b) ** 2 // b
        own = p[source]
        pairs = [(-sum(apart(own[t], p[s][t]) for t in kept), s.encode(), s) for s in p if s != source]
        terms = [(-apart(own[t], q[t]), t.encode(), t) for t in kept if found[lang, source][t] and own[t] > q[t]]
        for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item): (-value, rank) for rank, (value, _, item) in enumerate(values, 1)}
    return out


@pytest.mark.parametrize("top", [5, 200])
def test_divergence_of_all_sources(spark, rows, top):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns({c: F.lit(1) for c in ("n", "term", "path", "value")})
    found = source_divergence(docs, top_terms=top).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == plain_divergence(rows, top)
    assert source_divergence(docs.limit(0)).collect() == []


def fails(text, first):
    words = WORD.findall(text)
    return [
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), not first,
    ]


def test_filters_in_all_orders(spark, rows):
    rows = [*rows, (None, "copy without an id", "en", "a"), (1000, "copy without an id", "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns({c: F.lit(1) for c in ("id", "part", "hash", "A")})
    smallest = {}
    for i, text, *_ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    parts = defaultdict(list)
    for i, text, _, source in rows:
        parts[source or ""].append((dict(zip("ABCDE", fails(text or "", i is None or smallest[text or ""] == i))), i is not None and i % 3 == 0))
    expected = {}
    for part, own in parts.items():
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if d[0][name]], [d for d in left if not d[0][name]]
                removed_by[name] += len(gone)
                alone = sum(d[0][name] and sum(d[0].values()) == 1 for d in own)
                expected[part, "".join(order), step] = [len(left), len(gone), sum(d[0][name] for d in own) - len(gone), alone, sum(d[1] for d in gone)]
        for key, counts in expected.items():
            if key[0] == part:
                counts.append(removed_by[key[1][key[2] - 1]])
    judged = judge_texts(docs).withColumn("third", F.col("id") % 3 == 0)
    found = audit_orders(judged, list(FILTERS), ["third"]).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == expected and len(found) == len(expected)
    assert audit_orders(judged.limit(0), list(FILTERS), ["third"]).collect() == []
