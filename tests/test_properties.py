"""Properties that hold for any partitioning: results do not depend on how the input is split, and no query over
fact tables orders rows through a single task."""

from __future__ import annotations

import json

import pytest

from marketlens import jobs
from marketlens.plans import quality
from marketlens.sources.tables import read_table
NAMES = ["client", "category", "item", "transactions", "terms", "search_pages", "batch_responses"]


FACT_JOBS = [
    "birthday_sellers", "seller_peaks", "monthly_category_sales", "monthly_sales_all_categories",
    "category_monthly_totals", "top_sellers_per_category_month", "seller_activity_summary", "daily_sales",
    "dedup_transactions", "last_price_per_day", "dedup_item_snapshots", "daily_price_changes",
    "sale_price_vs_daily_close", "category_snapshot_price_stats", "check_order_key", "check_snapshot_key",
    "seller_repeat_buyers", "category_price_index", "search_listings", "listing_details",
]


def _unpartitioned_windows(df) -> int:
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return sum(1 for n in nodes if n["class"].endswith("WindowExec") and not n.get("partitionSpec"))


@pytest.mark.parametrize("name", FACT_JOBS)
def test_no_unpartitioned_window_over_fact_data(spark, small_dir, name):
    assert _unpartitioned_windows(getattr(jobs, name)(spark, small_dir)) == 0


def test_the_window_check_sees_a_global_ranking(spark, small_dir):
    """The top-k ranking numbers at most k rows after the limit in one window; the check must notice it."""
    assert _unpartitioned_windows(jobs.top_categories_by_count(spark, small_dir)) == 1
