"""Demand reports against plain SQL and a direct version over the same tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import cooccurrence
from marketlens.operators.cooccurrence import most_common_partners
from marketlens.plans import demand
from tests import brute
from tests.compare import assert_matches_sql, assert_same


@pytest.mark.parametrize(
    "job,sql",
    [(jobs.listing_sell_through, demand.LISTING_SELL_THROUGH_SQL), (jobs.buyer_cohorts, demand.BUYER_COHORTS_SQL)],
)
def test_report_matches_sql(spark, oracle_case, job, sql):
    base, con = oracle_case
    assert_matches_sql(job(spark, base), con, sql)


def test_search_rank_vs_sales(spark, oracle_case):
    base, _ = oracle_case
    best = {}
    for (term, offset), page in brute.counted_pages(base).items():
        for pos, r in enumerate(brute.results_of(page["payload"]) or []):
            if (i := brute.text(r, "id")) is not None:
                at = (-(offset + pos + 1), page["fetched_at"])
                best[term, i] = max(at, best.get((term, i), at))
    sales = {}
    for r in brute._records(brute.load(base, "transactions")):
        sales.setdefault(r["item_id"], []).append((r["order_id"], r["created_at"]))
    bands = {}
    for (term, i), (rank, seen) in best.items():
        listings, orders = bands.setdefault((term, "1-10" if rank >= -10 else "11-50" if rank >= -50 else "51+"), ([], set()))
        listings.append(i)
        orders |= {o for o, at in sales.get(i, []) if o and at and dt.timedelta(0) < at - seen <= dt.timedelta(days=30)}
    want = [(*k, len(listings), len(orders)) for k, (listings, orders) in bands.items()]
    assert_same(jobs.search_rank_vs_sales(spark, base), want)


def test_also_bought_matches_sql(spark, oracle_case):
    base, con = oracle_case
    assert_matches_sql(jobs.also_bought(spark, base), con, demand.ALSO_BOUGHT_SQL.format(k=jobs.TOP_K))


@pytest.mark.parametrize("wide", [1, 4, 30, 1_000])
def test_partners_in_huge_baskets(spark, wide):
    """Whichever baskets count as wide, the partners are the same; two baskets hold nearly everything."""
    rng = random.Random(wide)
    items = [f"i{x:02}" for x in range(60)]
    baskets = {b: set(rng.sample(items, rng.randrange(1, 7))) for b in range(40)} | {100: set(items), 101: set(items[5:]), 102: set(items[:35])}
    rows = [(i, b) for b, own in baskets.items() for i in own] * 2 + [(None, 1), ("i00", None)]
    found = most_common_partners(spark.createDataFrame(rows, "item string, basket int"), "item", "basket", k=5, wide=wide)
    want = set()
    for a in items:
        common = sorted((-n, b) for b in items if b != a and (n := sum(a in x and b in x for x in baskets.values())))
        want |= {(a, rank, b, -n) for rank, (n, b) in enumerate(common[:5], 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    """A few thousand rows make 100,000 pairs; no task counts many more of them than it should."""
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_TASK", 2_000)
    counted, item_pairs = [], cooccurrence._item_pairs
    monkeypatch.setattr(cooccurrence, "_item_pairs", lambda *a: counted.append(item_pairs(*a)) or counted[-1])
    rows = spark.range(20 * 101).selectExpr("concat('i', id) item", "id % 20 basket")
    found = most_common_partners(rows, "item", "basket", k=3)
    sizes = [r["count"] for r in counted[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20 * 101 * 100  # each pair in both directions
    assert max(sizes) < 2 * 2 * 2_000
    assert found.count() == 3 * 20 * 101


def test_partners_are_counted_and_ranked_after_one_shuffle(spark):
    rows = spark.range(300).selectExpr("concat('i', id % 40) item", "id % 70 basket")
    found = most_common_partners(rows, "item", "basket", k=3)
    assert found._jdf.queryExecution().sparkPlan().toString().count("Exchange") == 1  # the one asked for, by item
    found.collect()
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange ") == 1


def test_item_in_nearly_every_basket(spark, monkeypatch):
    """One item's partners would fill several tasks; they are dealt out, and the ranks stay right."""
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_TASK", 1_000)
    counted, item_pairs = [], cooccurrence._item_pairs
    monkeypatch.setattr(cooccurrence, "_item_pairs", lambda *a: counted.append(item_pairs(*a)) or counted[-1])
    pairs = [("top", b) for b in range(3_000)] + [(f"i{b % 2_900:04}", b) for b in range(3_000)]
    found = {tuple(r) for r in most_common_partners(spark.createDataFrame(pairs, "item string, basket int"), "item", "basket", k=2).collect()}
    assert found == {(f"i{i:04}", 1, "top", 1 + (i < 100)) for i in range(2_900)} | {("top", 1, "i0000", 2), ("top", 2, "i0001", 2)}
    sizes = [r["count"] for r in counted[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2 * 2_900 and max(sizes) < 2 * 1_000


@pytest.mark.parametrize("rows", [[], [("a", 1)], [("a", 1), ("a", 1), ("a", 2)], [("a", None), ("b", None), (None, 1), ("a", 1)]])
def test_no_partners(spark, rows):
    assert most_common_partners(spark.createDataFrame(rows, "item string, basket int"), "item", "basket").isEmpty()


def test_buyer_segments_match_sql(spark, oracle_case):
    base, con = oracle_case
    assert_matches_sql(jobs.buyer_segments(spark, base), con, demand.BUYER_SEGMENTS_SQL)
