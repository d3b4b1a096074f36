"""Queries added beyond the business answers: repeat buyers, the category price index and collector health."""

from __future__ import annotations

import math

import pandas as pd

from marketlens import jobs
from marketlens.plans import sales
from tests.compare import assert_matches_sql


def test_seller_repeat_buyers_matches_sql(spark, oracle_case):
    base, con = oracle_case
    assert_matches_sql(jobs.seller_repeat_buyers(spark, base), con, sales.SELLER_REPEAT_BUYERS_SQL)


def test_category_price_index_medians_within_rank_tolerance(spark, mid_dir, duck_mid):
    from marketlens.plans.snapshots import LAST_PRICE_PER_DAY_SQL

    closes = duck_mid.sql(
        "WITH c AS (" + LAST_PRICE_PER_DAY_SQL + ") SELECT CAST(datetime_ref AS DATE) AS day, price, "
        "CASE WHEN regexp_full_match(trim(category_id), '[0-9]+') THEN TRY_CAST(trim(category_id) AS BIGINT) END "
        "AS cat FROM c WHERE price IS NOT NULL"
    ).df()
    known = set(duck_mid.sql("SELECT category_id FROM category").df()["category_id"])
    closes = closes[closes["cat"].isin(known)]
    groups = {(int(k[0]), pd.Timestamp(k[1]).date()): sorted(float(p) for p in g["price"])
              for k, g in closes.groupby(["cat", "day"])}
    got = jobs.category_price_index(spark, mid_dir).collect()
    assert len(got) == len(groups)
    by_cat = {}
    for r in got:
        values = groups[(r["category_id"], r["day"])]
        n = len(values)
        assert r["closes"] == n
        target = math.ceil(0.5 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == float(r["median_close"])]
        assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)
        by_cat.setdefault(r["category_id"], []).append(r)
    for rows in by_cat.values():
        rows.sort(key=lambda r: r["day"])
        assert rows[0]["prev_day"] is None and rows[0]["change"] is None
        for a, b in zip(rows, rows[1:]):
            assert b["prev_day"] == a["day"] and b["change"] == b["median_close"] - a["median_close"]


def test_response_health_counts_failures(spark, mid_dir):
    health = jobs.response_health(spark, mid_dir)
    failed = jobs.failed_responses(spark, mid_dir).count()
    assert health.agg({"failed": "sum"}).first()[0] == failed
    for name in ["search_pages", "item_responses", "batch_responses"]:
        total = spark.read.parquet(f"{mid_dir}/{name}.parquet").distinct().count()
        got = health.where(f"source = '{name}'").agg({"responses": "sum"}).first()[0]
        assert got == total
    assert health.where("failure_share < 0 OR failure_share > 1").count() == 0


def test_stale_listings_matches_sql(spark, oracle_case):
    from marketlens.plans import snapshots

    base, con = oracle_case
    sql = snapshots.STALE_LISTINGS_SQL.format(days=jobs.STALE_AFTER_DAYS)
    assert_matches_sql(jobs.stale_listings(spark, base), con, sql)
