"""Approximate queries against exact answers within their tolerances, the non-broadcast join path, and plan
properties: no Python evaluation, filters pushed into the scan, partial aggregation before shuffles."""

from __future__ import annotations

import contextlib
import io
import math

import pytest

from marketlens import jobs
from marketlens.operators import joins
from marketlens.plans import sales
from marketlens.sources.tables import read_table
from tests.compare import assert_same


def _within(est: int, exact: int) -> tuple[bool, bool]:
    """(within 5%, within 15% + 2)."""
    return abs(est - exact) <= 0.05 * exact, abs(est - exact) <= 0.15 * exact + 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_buyers(spark, duck_mid, scale):
    from tests.conftest import data_dir, duck

    base = data_dir(scale)
    exact = {
        (r[0], r[1]): r[2]
        for r in duck(base).sql(
            "SELECT seller_id, strftime(created_at, '%Y-%m'), count(DISTINCT buyer_id) FROM transactions GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_buyers(spark, base).collect()}
    assert set(got) == set(exact)
    checks = [_within(got[k], exact[k]) for k in exact]
    assert all(c[1] for c in checks)
    assert sum(c[0] for c in checks) >= 0.99 * len(checks)


def test_approx_distinct_listings(spark, mid_dir, duck_mid):
    exact = dict(
        duck_mid.sql(
            "SELECT c.category_id, count(DISTINCT i.item_id) FROM item i JOIN category c ON "
            "CASE WHEN regexp_full_match(trim(i.category_id), '[0-9]+') THEN TRY_CAST(trim(i.category_id) AS BIGINT) "
            "END = c.category_id GROUP BY 1"
        ).fetchall()
    )
    got = dict(tuple(r) for r in jobs.approx_distinct_listings(spark, mid_dir).collect())
    assert set(got) == set(exact)
    checks = [_within(got[k], exact[k]) for k in exact]
    assert all(c[1] for c in checks) and sum(c[0] for c in checks) >= 0.99 * len(checks)


def test_approx_price_quantiles_within_rank_tolerance(spark, mid_dir, duck_mid):
    from marketlens.plans.snapshots import DEDUP_ITEM_SNAPSHOTS_SQL

    rows = duck_mid.sql(
        "WITH d AS (" + DEDUP_ITEM_SNAPSHOTS_SQL + ") SELECT c.category_id, d.price FROM d JOIN category c ON "
        "CASE WHEN regexp_full_match(trim(d.category_id), '[0-9]+') THEN TRY_CAST(trim(d.category_id) AS BIGINT) END"
        " = c.category_id WHERE d.price IS NOT NULL"
    ).fetchall()
    values = {}
    for cat, price in rows:
        values.setdefault(cat, []).append(float(price))
    got = jobs.approx_price_quantiles(spark, mid_dir).collect()
    assert {r["category_id"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["category_id"]])
        n = len(vals)
        assert r["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == float(r[col])]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_sellers(spark, scale):
    from tests.conftest import data_dir, duck

    base = data_dir(scale)
    counts = dict(duck(base).sql("SELECT seller_id, count(*) FROM (SELECT DISTINCT * FROM transactions) GROUP BY 1")
                  .fetchall())
    total = sum(counts.values())
    got = dict(tuple(r) for r in jobs.approx_top_sellers(spark, base).collect())
    must = {s for s, c in counts.items() if c >= 0.01 * total}
    never = {s for s, c in counts.items() if c < 0.005 * total}
    assert must <= set(got) and not (set(got) & never)
    assert all(abs(got[s] - counts[s]) <= 0.001 * total for s in got)


def test_join_small_falls_back_to_a_shuffled_join(spark, mid_dir, monkeypatch):
    txn, cat = read_table(spark, mid_dir, "transactions"), read_table(spark, mid_dir, "category")
    want = sales.category_monthly_totals(txn, cat).collect()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    original = joins.join_small

    def tiny(big, small, on, how="inner", max_rows=1):
        return original(big, small, on, how, max_rows=1)

    monkeypatch.setattr(sales, "join_small", tiny)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sales.category_monthly_totals(txn, cat)
        assert "BroadcastHashJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert_same(got, want)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


BATCH_JOBS = [
    "birthday_sellers", "monthly_category_sales", "last_price_per_day", "seller_activity_summary", "daily_sales",
    "search_listings", "listing_details", "listed_item_details", "price_histogram", "price_density",
    "data_quality_report", "ingest_item", "approx_distinct_buyers", "category_price_index", "id_batches",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation_in_plans(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]:
        assert node not in plan


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_period_filter_reaches_the_scan(spark, small_dir):
    txn = read_table(spark, small_dir, "transactions")
    plan = _formatted(sales.seller_sales_count(txn, **jobs.SALES_PERIOD))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(created_at" in p and "LessThanOrEqual(created_at" in p for p in pushed)


def test_aggregates_run_partially_before_the_shuffle(spark, small_dir):
    txn = read_table(spark, small_dir, "transactions")
    plan = sales.daily_sales(txn)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan
