"""Snapshot queries against their plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.plans import snapshots
from tests.compare import assert_matches_sql

CASES = [
    (jobs.last_price_per_day, snapshots.LAST_PRICE_PER_DAY_SQL),
    (jobs.dedup_item_snapshots, snapshots.DEDUP_ITEM_SNAPSHOTS_SQL),
    (jobs.daily_price_changes, snapshots.DAILY_PRICE_CHANGES_SQL),
    (jobs.sale_price_vs_daily_close, snapshots.SALE_PRICE_VS_DAILY_CLOSE_SQL),
    (jobs.category_snapshot_price_stats, snapshots.CATEGORY_SNAPSHOT_PRICE_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_snapshot_job_matches_sql(spark, oracle_case, job, sql):
    base, con = oracle_case
    assert_matches_sql(job(spark, base), con, sql)


def test_last_price_per_day_is_a_fixed_point(spark, mid_dir):
    once = jobs.last_price_per_day(spark, mid_dir)
    twice = snapshots.last_price_per_day(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_daily_close_view_is_published(spark, mid_dir):
    jobs.last_price_per_day(spark, mid_dir)
    assert spark.table("daily_close").count() == spark.table("last_price_per_day").count()


def test_business_answers_refresh_rebuilds_three_tables(spark, small_dir):
    counts = {r["table_name"]: r["rows"] for r in jobs.business_answers_refresh(spark, small_dir).collect()}
    assert set(counts) == {"birthday_sellers", "monthly_category_sales", "last_price_per_day"}
    for name, rows in counts.items():
        assert spark.table(name).count() == rows
    assert spark.table("daily_close").count() == counts["last_price_per_day"]
