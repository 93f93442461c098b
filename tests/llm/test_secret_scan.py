"""The secret scan against the same search in plain Python. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from casepanel.llm import secrets

FORMS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]


def plain_search(text):
    found = [(m.start(), i, m.end(), name) for i, (name, form, group, least) in enumerate(FORMS) for m in form.finditer(text) if len(m[group]) >= least]
    return [(start, end, name) for start, _, end, name in sorted(found)]


def digits(rng, n, letters="0123456789abcdef"):
    return "".join(rng.choice(letters) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    parts = [
        "password", "Secret", "token", " = ", ":", "=", '"', "'", " ", "\n", "é", "👩 ", "words and more ", "AKIA", "api_key=", "abcdefgh", "AKIAAKIA", "x.y",
        lambda: digits(rng, rng.randrange(28, 40)), lambda: "AKIA" + digits(rng, rng.randrange(8, 16), "ABCXYZ0189"), lambda: digits(rng, 12),
    ]
    made = ["".join(p() if callable(p) else p for p in rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    return [None, "", *made]


def test_finds_what_a_plain_search_finds(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit(None).cast("string"))
    for row in secrets.scan_secrets(docs).collect():
        own = [(s["start"], s["end"], s["kind"]) for s in row["spans"] if s["kind"] != "key"]
        assert own == plain_search(texts[row["doc_id"]] or ""), texts[row["doc_id"]]


def test_masks_what_a_plain_search_masks(spark, texts):
    docs = spark.createDataFrame([(i, text * 30 if text else text) for i, text in enumerate(texts)], "doc_id long, text string").withColumn("source", F.lit("a"))
    rows = docs.join(secrets.scan_secrets(docs), "doc_id").select("text", "spans", secrets.mask(F.col("text"), F.col("spans")).alias("masked")).collect()
    for row in rows:
        out, at = "", 0
        for span in row["spans"]:
            if span["start"] >= at:
                out += row["text"][at : span["start"]] + ("<example secret>" if span["public"] else "<secret>")
            at = max(at, span["end"])
        assert row["masked"] == (out + row["text"][at:] if row["text"] is not None else None)


def test_a_list_of_many_hashes_takes_seconds(spark):
    rng = random.Random(4)
    hashes = [digits(rng, 40) for _ in range(100_000)]
    docs = spark.createDataFrame([(1, "\n".join(hashes), "a")], "doc_id long, text string, source string")
    begin = time.monotonic()
    found = docs.join(secrets.scan_secrets(docs), "doc_id").select(F.size("spans"), secrets.mask(F.col("text"), F.col("spans"))).first()
    assert time.monotonic() - begin < 60
    assert found[0] == len(hashes)
    assert found[1] == "\n".join(["<secret>"] * len(hashes))


def test_a_value_in_many_places_of_one_owner_is_public(spark):
    example, live = "aZ9kQ2mX7vB4nL1pR8sT", "qW3eR5tY7uI9oP1aS2dF"
    words = "north south east west up down left right in out over under".split()
    copied = [(i, f"the {a} and {b} example {example}", "a") for i, (a, b) in enumerate((a, b) for a in words for b in words)]
    own = [(1000 + i, f"my own notes, copy {'v' * (i % 3)}: the same text stands before it {live}", "a") for i in range(60)]
    docs = spark.createDataFrame(copied + own, "doc_id long, text string, source string")
    found = {row["doc_id"]: [s["kind"] for s in row["spans"]] for row in secrets.scan_secrets(docs).collect()}
    assert all(found[i] == [] for i in range(len(copied)))
    assert all(found[1000 + i] == ["key"] for i in range(60))
