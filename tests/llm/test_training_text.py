"""The training text operators on small rows made up for these tests, credentials included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F

from casepanel.llm import contamination, jobs, languages, licenses, mixing, passages, quality, secrets, tokens, urls
from casepanel.llm.components import connected_components
from casepanel.llm.near_duplicates import near_duplicates

MODEL = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, id string, hash string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, rows):
    """Documents with further columns that are named like the operators' own."""
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], SCHEMA)


def sentence(rng, n):
    return " ".join(rng.choice("ab cd efg hijk lmno pq rstu vwx yz the of and".split()) + rng.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(5)
    long = " ".join(sentence(rng, 30) + "." for _ in range(700))
    rows = [
        (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", None), (4, "one", None, "a"), (5, long, "en", "a"),
        (6, long, "en", "b"), (6, long, "en", "b"), (7, "...!!! ???", "de", "b"), (8, "é" * 50 + " 漢字 👩‍👩‍👧", None, "c"),
        (9, "one", "en", "a"),
    ]
    return frame(spark, rows)


def operators(spark):
    rules = spark.createDataFrame([("net/", "block")], "rule string, verdict string")
    listed = spark.createDataFrame([("http://a.org/x",), (None,)], "url string")
    benchmark = spark.createDataFrame([(1, "the quick brown fox jumps over the lazy dog"), (2, None), (3, "")], "item_id long, text string")

    def mix(docs):
        sizes = docs.select(F.col("doc_id").alias("id"), "source", mixing.count_words(F.col("text")).alias("size"))
        totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        return mixing.mix_sources(sizes, mixing.share_targets(mixing.cyclic_weights(totals)))

    return {
        "near duplicates": near_duplicates,
        "urls": lambda docs: urls.judge_urls(docs, rules, listed, "doc_id", "text"),
        "mix": mix,
        "licenses": licenses.label_licenses,
        "tokens": lambda docs: tokens.count_tokens(docs, MODEL, 10, keep_steps=True),
        "languages": lambda docs: languages.identify_languages(docs, languages.learn_profiles(docs)),
        "leaks": lambda docs: contamination.find_leaks(docs, benchmark),
        "passages": passages.cut_repeated_passages,
        "quality": lambda docs: quality.judge_quality(quality.measures(docs)),
        "secrets": secrets.scan_secrets,
    }


ONE_ROW_EACH = {"near duplicates", "urls", "mix", "licenses", "tokens", "languages", "quality", "secrets"}


@pytest.mark.parametrize("name", sorted(ONE_ROW_EACH | {"leaks", "passages"}))
def test_odd_rows_and_empty_tables(spark, odd, name):
    operator = operators(spark)[name]
    rows = operator(odd).collect()
    if name in ONE_ROW_EACH:
        assert {r[0] for r in rows} == {1, 2, 3, 4, 5, 6, 7, 8, 9}
    assert operator(odd.limit(0)).collect() == []


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [None, "", "word", "Word"]
    for _ in range(12):
        base = sentence(rng, rng.choice([8, 40, 120])).split()
        for _ in range(rng.choice([1, 3, 14])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 12)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    component = list(range(len(texts)))
    for _ in texts:  # enough rounds for the longest chain
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = near_duplicates(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]), shingle=2).collect()
    assert {r["id"]: (r["n_shingles"], r["component"]) for r in found} == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (60, 50), (50, 60)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(50, 50), (60, 50)}


def test_urls(spark):
    cases = {
        "http://A.Example.NET/en/1": "allow", "https://example.net/de/": "block", "http://net": "allow", "x": "allow", None: "allow",
        "http://www.a.org/x/?utm_source=b#c": "block", "http://a.org/xy": "allow", "http://notnet/": "allow",
    }
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("net/", "block")], "rule string, verdict string")
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    found = urls.judge_urls(pages, rules, spark.createDataFrame([("https://a.org/x",)], "url string")).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == dict(enumerate(cases.values()))


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice("abcd") if i % 9 else None, rng.randrange(1, 900)) for i in range(1500)]
    sizes = spark.createDataFrame(rows, "id long, source string, size long")
    targets = mixing.share_targets(mixing.cyclic_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))))
    runs = [sorted(mixing.mix_sources(sizes.repartition(n), targets).collect(), key=lambda r: r["id"]) for n in (2, 5)]
    assert runs[0] == runs[1]
    taken, goal = defaultdict(int), {}
    for row in runs[0]:
        assert 0 <= row["copies"] <= 3
        taken[row["source"]] += row["copies"] * row["size"]
        goal[row["source"]] = row["target"]
    assert sum(goal.values()) == pytest.approx(sum(r[2] for r in rows))
    assert all(abs(taken[s] - goal[s]) < 0.01 * goal[s] for s in goal)


def test_sources_of_one_word_texts_meet_their_targets(spark):
    targets = {"more": 900.0, "less": 30.0}
    sizes = spark.createDataFrame([(i, source, 1) for i, source in enumerate(sorted(targets) * 300)], "id bigint, source string, size bigint")
    wanted = spark.createDataFrame([(source, 300, target) for source, target in targets.items()], "source string, source_size bigint, target double")
    taken = dict(mixing.mix_sources(sizes, wanted).groupBy("source").agg(F.sum(F.col("copies") * F.col("size"))).collect())
    assert taken["more"] == 900 and abs(taken["less"] - 30) <= 15


def test_full_sources_pass_on_their_share(spark):
    sizes = spark.createDataFrame([("a", 10, 5), ("b", 100, 2), ("c", 50, 1)], "source string, source_size long, weight int")
    assert {r["source"]: r["target"] for r in mixing.share_targets(sizes).collect()} == pytest.approx({"a": 30, "b": 260 / 3, "c": 130 / 3})


def test_license_phrases_and_changed_notices(spark):
    notice = "Redistribution and use in source and binary forms, with or without some modification, are permitted provided that the conditions are met"
    texts = ["x Under the MIT-license, under the mit license", "apache license version 3", notice, "cc by nc cc by nc"]
    found = {r["id"]: r for r in licenses.label_licenses(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    assert [found[i]["labels"] for i in range(4)] == ["mit", "", "bsd", "cc-by-nc"]
    assert [found[i]["n_base"] for i in range(4)] == [2, 0, 0, 2]
    assert (found[0]["first_word"], found[0]["last_word"], found[2]["base_labels"]) == (1, 5, "")


@pytest.mark.parametrize("text", ["", " ", "a", "  two  spaces ", "▁x ▁", "<s> </s>\n\n\tend", "漢字 ½ unbelievable antidisestablishment"])
def test_every_prefix_has_its_own_token_count(text):
    counter = tokens.PrefixCounter(MODEL.read_bytes())
    model = sentencepiece.SentencePieceProcessor(model_file=str(MODEL))
    words, counts = counter.words([text])[0]
    expected = [len(model.encode(text[:i])) for i in range(len(text) + 1)]
    assert tokens.prefix_counts(counter.steps(words)).tolist() == expected
    for budget in range(6):
        assert counter.fits(words, counts, budget) == max(i for i, n in enumerate(expected) if n <= budget)


def test_the_job_counts_the_tokens_of_every_prefix(spark, scratch):
    texts = ["two words", "漢字 and  spaces\n", "", None, "𓀀😀x two wordsmiths"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    model = sentencepiece.SentencePieceProcessor(model_file=str(MODEL))
    expected = {}
    for i, text in enumerate(texts):
        counts = [len(model.encode((text or "")[:n])) for n in range(len(text or "") + 1)]
        steps = bytes((b - a) & 0xFF for a, b in pairwise(counts))
        expected[i] = (counts[-1], hashlib.sha256(steps).hexdigest())
    found = jobs.token_counts(spark, scratch, str(MODEL.parent)).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["steps_sha256"]) for r in found} == expected


def test_a_long_text_without_spaces_is_not_encoded_over_and_over(monkeypatch):
    class Metered(sentencepiece.SentencePieceProcessor):
        seen = 0

        def encode(self, texts, **options):
            Metered.seen += len(texts) if isinstance(texts, str) else sum(map(len, texts))
            assert Metered.seen < 2_000_000
            return super().encode(texts, **options)

    model = sentencepiece.SentencePieceProcessor(model_file=str(MODEL))
    monkeypatch.setattr(sentencepiece, "SentencePieceProcessor", Metered)
    counter = tokens.PrefixCounter(MODEL.read_bytes())
    rng = random.Random(9)
    text = "".join(rng.choice("abcdeinorst漢字。\n") for _ in range(20_000))
    words, counts = counter.words([text])[0]
    fits = counter.fits(words, counts, 4096)
    assert counts.tolist() == [len(model.encode(text))]
    assert len(model.encode(text[:fits])) <= 4096 < min(len(model.encode(text[:i])) for i in range(fits + 1, fits + 40))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"en": ["the", "ing", "wh", "tion"], "fr": ["eau", "que", "oi", "é"], "de": ["sch", "keit", "ung", "ü"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20))
    rows = [(i, text(lang), lang, None) for i, lang in enumerate(list(parts) * 30)]
    profiles = languages.learn_profiles(frame(spark, rows[:45]))
    found = languages.identify_languages(frame(spark, rows[45:]), profiles).collect()
    assert sum(r["lang_pred"] == rows[r["id"]][2] for r in found) >= 0.95 * len(found)


def test_edited_items_are_found(spark):
    rng = random.Random(4)
    items = [[f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 20, 45]))] for _ in range(30)]
    rows, truth = [], set()
    for i in range(60):
        words = list(items[i % 30])
        for _ in range(contamination.allowed_edits(len(words), 20)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(["other"] * 20 + words + ["text"] * 20), None, None))
        truth.add((i, i % 30))
    rows.append((60, "other text " * 40, None, None))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r["id"], r["item_id"]) for r in contamination.find_leaks(frame(spark, rows), benchmark).collect()}
    assert len(found & truth) >= 0.95 * len(truth) and not found - truth


def test_distance_to_the_closest_part():
    def slow(item, text):
        row = [0] * (len(text) + 1)
        for i, word in enumerate(item, 1):
            row, above = [i], row
            for j, other in enumerate(text, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (word != other)))
        return min(row)

    rng = random.Random(6)
    for _ in range(200):
        item, text = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (9, 20))
        assert contamination.closest(item, text)[0] == slow(item, text)


def test_repeated_passages_go_but_their_first_place_stays(spark):
    rng = random.Random(7)
    lines = [sentence(rng, 12) + "." for _ in range(60)]
    shared = " ".join(lines[:6])
    rows = [(1, " ".join(lines[10:14]) + " " + shared), (2, " ".join(lines[20:24]) + " " + shared + " " + lines[30]), (3, " ".join(lines[40:48])), (4, lines[50] + " " + lines[0])]
    found = passages.cut_repeated_passages(frame(spark, [(*r, None, None) for r in rows])).collect()
    assert [tuple(r) for r in found] == [(2, " ".join(lines[20:24]) + " " + lines[30], 6, [1])]


def test_repeated_passages_go_to_their_last_sentence(spark):
    rng = random.Random(10)
    own = [sentence(rng, 12) + "." for _ in range(4)]
    shared = " ".join(sentence(rng, n) + "." for n in (10, 10, 5))
    rows = [(1, f"{own[0]} {shared} {own[1]}"), (2, f"{own[2]} {shared} {own[3]}")]
    found = passages.cut_repeated_passages(frame(spark, [(*r, None, None) for r in rows])).collect()
    assert [tuple(r) for r in found] == [(2, f"{own[2]} {own[3]}", 3, [1])]


def test_a_repeated_passage_can_be_one_sentence_or_have_no_spaces(spark):
    rng = random.Random(11)
    own = [sentence(rng, 12) + "." for _ in range(4)]
    notice = sentence(rng, 60) + "."
    han = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(n)) + "。"
    paragraph = han(25) + han(30)
    rows = [(1, f"{own[0]} {notice} {own[1]}"), (2, f"{own[2]} {notice} {own[3]}"), (3, han(12) + paragraph + han(9)), (4, (a := han(15)) + paragraph + (b := han(8)))]
    rows += [(5, f"{sentence(rng, 30)} {notice}"), (6, own[0] + " " + han(12))]
    found = {r["id"]: r for r in passages.cut_repeated_passages(frame(spark, [(*r, None, None) for r in rows])).collect()}
    assert {i: r["first_ids"] for i, r in found.items()} == {2: [1], 4: [3], 5: [1]}
    assert (found[2]["text"], found[4]["text"]) == (f"{own[2]} {own[3]}", a + b)
    # Inside a longer sentence a passage goes from its first division on.
    assert 30 <= len(found[5]["text"].split()) <= 40


def test_quality_counts_and_junk(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 80) + "\nend of it.\nend of it.") for i in range(80)] + [(100 + i, "SPAM*** NOW$$$ " * 40) for i in range(9)]
    rows += [(200 + i, " ".join(f"{w}***" for w in sentence(rng, 60).split())) for i in range(9)]
    measured = {r["doc_id"]: r for r in quality.judge_quality(quality.measures(frame(spark, [(*r, None, None) for r in rows]))).collect()}
    for i, text in rows:
        words, places = WORD.findall(text), defaultdict(list)
        for at in range(len(words) - 7):
            places[tuple(words[at : at + 8])].append(at)
        repeated = {at + k for found in places.values() if len(found) > 1 for at in found for k in range(8)}
        assert (measured[i]["n_words"], measured[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert (measured[i]["word_chars"], measured[i]["n_symbols"]) == (sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert measured[i]["n_dup_lines"] == (i < 100)
        assert measured[i]["kept"] == (i < 100)


def test_secrets_by_form_and_by_owner(spark):
    own, public = "x9Kq2LmP7vRt4WzB1cYd", "q1W2e3R4t5Y6u7I8o9P0"
    rows = [(i, f"é {public} and", None, f"owner{i}") for i in range(4)]
    rows += [(10, f"é Password = hunter2hunter2, {own} {'ab12' * 8} AKIA{'Z9' * 8}", None, "a")]
    docs = frame(spark, rows)
    found = {r["doc_id"]: r["spans"] for r in secrets.scan_secrets(docs).collect()}
    assert all(found[i] == [] for i in range(4))
    assert [(s["kind"], s["start"], s["end"]) for s in found[10]] == [("assign", 2, 27), ("key", 29, 49), ("hex", 50, 82), ("access", 83, 103)]
    masked = docs.join(secrets.scan_secrets(docs), "doc_id").select("doc_id", secrets.mask(F.col("text"), F.col("spans")).alias("text"))
    assert {r["doc_id"]: r["text"] for r in masked.collect()}[10] == "é <secret>, <secret> <secret> <secret>"
