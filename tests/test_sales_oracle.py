"""Sales reports against their plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.plans import sales
from tests.compare import assert_matches_sql

CASES = [
    (jobs.birthday_sellers, sales.BIRTHDAY_SELLERS_SQL, jobs.BIRTHDAY_PARAMS),
    (jobs.birthday_top_sellers, sales.BIRTHDAY_TOP_SELLERS_SQL, jobs.BIRTHDAY_PARAMS),
    (jobs.seller_peaks, sales.SELLER_PEAKS_SQL, jobs.PEAK_PARAMS),
    (jobs.seller_sales_count, sales.SELLER_SALES_COUNT_SQL, jobs.SALES_PERIOD),
    (jobs.monthly_category_sales, sales.MONTHLY_CATEGORY_SALES_SQL, {"category_name": jobs.CATEGORY_NAME}),
    (jobs.monthly_sales_all_categories, sales.MONTHLY_SALES_ALL_CATEGORIES_SQL, {}),
    (jobs.category_monthly_totals, sales.CATEGORY_MONTHLY_TOTALS_SQL, {}),
    (jobs.top_sellers_per_category_month, sales.TOP_SELLERS_PER_CATEGORY_MONTH_SQL, {"k": jobs.TOP_K}),
    (jobs.seller_activity_summary, sales.SELLER_ACTIVITY_SUMMARY_SQL, {}),
    (jobs.daily_sales, sales.DAILY_SALES_SQL, {}),
    (jobs.dedup_transactions, sales.DEDUP_TRANSACTIONS_SQL, {}),
]


@pytest.mark.parametrize("job,sql,params", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_job_matches_sql(spark, oracle_case, job, sql, params):
    base, con = oracle_case
    assert_matches_sql(job(spark, base), con, sql.format(**params))
