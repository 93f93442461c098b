"""Filters let all of their own keys pass and few others, however many keys they have."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from casepanel.llm import bloom
from casepanel.llm.hash_filters import hash_filter, may_have


@pytest.mark.parametrize("broadcast", [True, False])
def test_five_million_keys_stop_other_keys(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(bloom, "MOST_BROADCAST", 0)
    keys = spark.range(5_000_000)
    known = bloom.build(keys, F.col("id"))
    others = spark.range(10_000_000, 10_200_000)
    assert bloom.possible(others, F.col("id"), known).count() < 0.05 * 200_000
    assert bloom.possible(keys.where("id % 50 = 0"), F.col("id"), known).count() == 100_000


def test_a_filter_without_keys_stops_everything(spark):
    none = spark.range(0)
    assert bloom.possible(spark.range(100), F.col("id"), bloom.build(none, F.col("id"))).count() == 0
    assert not may_have(hash_filter(none.select(F.array("id").alias("hashes")), "hashes"), np.arange(100, dtype=np.uint64)).any()


def test_hash_filters_grow_with_their_hashes(spark):
    rows = spark.range(20_000).select(F.transform(F.sequence(F.lit(1), F.lit(100)), lambda i: F.xxhash64("id", i)).alias("hashes"))
    known = hash_filter(rows, "hashes")
    own = np.array(rows.limit(50).toPandas()["hashes"].tolist(), dtype=np.int64).view(np.uint64)
    others = np.random.default_rng(1).integers(0, 1 << 64, (1000, 96), dtype=np.uint64)
    assert may_have(known, own).all()
    assert may_have(known, others).any(axis=1).mean() < 0.05
