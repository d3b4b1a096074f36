"""The saved monthly sales follow the orders, and only changed months are written again."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import sales
from tests.compare import assert_matches_sql, assert_same


def _files(spark):
    """When each month's data was written."""
    found = {}
    for path in spark.table("monthly_sales").inputFiles():
        path = path.removeprefix("file://").removeprefix("file:")
        found.setdefault(path.split("year_month=")[1].split("/")[0], set()).add((path, os.stat(path).st_mtime_ns))
    return found


def test_refresh_monthly_sales(spark, small_dir, tmp_path):
    def run(orders, client):
        orders.write.mode("overwrite").parquet(f"{tmp_path}/{run.n}/transactions.parquet")
        client.write.mode("overwrite").parquet(f"{tmp_path}/{run.n}/client.parquet")
        found, base = jobs.refresh_monthly_sales(spark, f"{tmp_path}/{run.n}"), f"{tmp_path}/{run.n}"
        assert_same(found, jobs.monthly_sales_all_categories(spark, base).collect())
        run.n += 1
        return _files(spark)

    run.n = 0
    orders, client = (spark.read.parquet(f"{small_dir}/{x}.parquet") for x in ("transactions", "client"))
    first = run(orders, client)
    assert len(first) == 36 and run(orders.union(orders.limit(50)), client) == first
    late = orders.limit(1).withColumns({"order_id": F.lit("late"), "created_at": F.lit("2020-03-05 10:00:00").cast("timestamp_ntz")})
    second = run(orders.union(late), client)
    assert {m for m in first if first[m] != second[m]} == {"2020-03"}
    third = run(orders.where("month(created_at) != 7 or year(created_at) != 2019"), client)
    assert set(first) - set(third) == {"2019-07"} and {m for m in third if third[m] != second[m]} == {"2020-03"}
    fourth = run(orders, client)
    assert set(fourth) == set(first) and {m for m in third if third[m] != fourth[m]} == set()
    seller = orders.where("year(created_at) = 2021").first().seller_id
    fifth = run(orders, client.withColumn("name", F.when(F.col("client_id") == seller, "New name").otherwise(F.col("name"))))
    sold = {r[0] for r in orders.where(F.col("seller_id") == seller).select(F.date_format("created_at", "yyyy-MM")).distinct().collect()}
    assert {m for m in fifth if fifth[m] != fourth[m]} <= sold


def test_refresh_matches_sql(spark, oracle_case):
    base, con = oracle_case
    for _ in range(2):
        assert_matches_sql(jobs.refresh_monthly_sales(spark, base), con, sales.MONTHLY_SALES_ALL_CATEGORIES_SQL)
