"""The command-line entry lists every job and runs one."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlens import __main__ as cli
from marketlens import jobs


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "monthly_category_sales" in names and "stream_last_price_per_day" in names and len(names) >= 60


def test_runs_a_job_to_parquet(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert cli.main(["daily_sales", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_own_parameters(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    category = spark.read.parquet(f"{small_dir}/category.parquet").where("category_id = 602").first().category_name
    for job, options, want in [
        ("monthly_category_sales", ["--category", category], jobs.monthly_category_sales(spark, small_dir, category_name=category)),
        ("seller_sales_count", ["--start", "2021-03-01", "--end", "2021-04-01"], jobs.seller_sales_count(spark, small_dir, "2021-03-01", "2021-04-01")),
        ("search_listings", ["--cap", "7"], jobs.search_listings(spark, small_dir, cap=7)),
    ]:
        rows = want.collect()
        assert cli.main([job, small_dir, *options, "--output", out]) == 0
        assert rows and sorted(spark.read.parquet(out).collect()) == sorted(rows)
    assert max(r["rank"] for r in rows) == 7
    assert cli.main(["birthday_sellers", small_dir, "--as-of", "today", "--threshold", "0", "--output", out]) == 0
    with pytest.raises(SystemExit):
        cli.main(["daily_sales", small_dir, "--cap", "7"])
