"""License phrases against a plain search, and whole licenses whose texts are made up for the test."""

from __future__ import annotations

import random
import re

from casepanel.llm.licenses import PHRASES, label_licenses

PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(1)
    parts = [phrase for phrase, _ in PHRASES] + ["under the", "mit license", "cc-by", "NC", "é", "Apache License,", "version 2", "x\ny"]
    rows = [(i if i % 7 else None, " ".join(rng.choices(parts, k=rng.randrange(12)))) for i in range(150)] + [(1, None)]
    expected = []
    for i, text in rows:
        words = PLAIN_WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        found = [(at, label) for phrase, label in PHRASES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in found]
        expected.append((i, len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = label_licenses(docs).select("id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_any_part_of_a_whole_license_is_labelled_but_no_scattered_runs(spark):
    rng = random.Random(2)
    license_words = [f"w{rng.randrange(300)}" for _ in range(900)]
    other = lambda n: [f"other{rng.randrange(10_000)}" for _ in range(n)]
    middle = license_words[400:460]
    edited = [word for i, word in enumerate(middle) if i % 9] + ["more"]
    scattered = [word for i in range(100, 400, 6) for word in license_words[i : i + 3] + other(5)]
    texts = [other(50) + middle + other(50), other(9) + edited, scattered, license_words, license_words[200:215], other(200)]
    notices = spark.createDataFrame([(" ".join(license_words), "made-up"), (None, "none"), ("too short", "short")], "text string, label string")
    found = {r["id"]: r for r in label_licenses(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), notices).collect()}
    assert [found[i]["labels"] for i in range(6)] == ["made-up", "made-up", "", "made-up", "", ""]
    assert found[0]["score"] == found[3]["score"] == 1


def test_a_text_can_hold_thousands_of_notices(spark):
    notice = "this is free and unencumbered software released into the public domain "
    found = label_licenses(spark.createDataFrame([(1, notice * 5_000)], "doc_id long, text string")).first()
    assert (found["n_words"], found["labels"]) == (55_000, "unlicense")
