"""Operator unit tests: the distributed row index, spreading single-split inputs, and top-k helpers."""

from __future__ import annotations

import random

from marketlens.operators.dedup import latest_per_key, spread


def test_spread_only_when_too_few_splits(spark):
    wide = spark.range(1000).repartition(64)
    assert spread(wide, "id") is wide
    narrow = spark.range(1000).coalesce(1)
    assert spread(narrow, "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_latest_per_key_prefers_in_order_with_nulls_lowest(spark):
    df = spark.createDataFrame(
        [("k", 1, None, "x"), ("k", 1, 5, "a"), ("k", 0, 9, "z"), ("j", None, None, "q")],
        "k string, p int, q int, r string",
    )
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], ["p", "q"]).collect()) == [
        ("j", None, None, "q"), ("k", 1, 5, "a")]
