"""Constraint checks and ingest jobs against plain SQL over the same tables, and planted violations."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens import jobs, schemas
from marketlens.plans import ingest, quality
from tests.compare import assert_matches_sql, assert_same

CASES = [
    (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (jobs.check_types, quality.CHECK_TYPES_SQL),
    (jobs.check_order_key, quality.CHECK_ORDER_KEY_SQL),
    (jobs.check_snapshot_key, quality.CHECK_SNAPSHOT_KEY_SQL),
    (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    (jobs.check_foreign_key, quality.CHECK_FOREIGN_KEY_SQL),
    (jobs.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    (jobs.ingest_client, ingest.ingest_sql("client", [f.name for f in schemas.CLIENT])),
    (jobs.ingest_category, ingest.ingest_sql("category", [f.name for f in schemas.CATEGORY])),
    (jobs.ingest_item, ingest.ingest_sql("item", [f.name for f in schemas.ITEM])),
    (jobs.ingest_transactions, ingest.ingest_sql("transactions", [f.name for f in schemas.TRANSACTIONS])),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_matches_sql(spark, oracle_case, job, sql):
    base, con = oracle_case
    assert_matches_sql(job(spark, base), con, sql)


def test_ingest_partitions_distinct_rows(spark, mid_dir):
    good = jobs.ingest_transactions(spark, mid_dir)
    bad = spark.table("transactions_quarantine")
    raw = spark.read.parquet(f"{mid_dir}/transactions.parquet").distinct()
    assert good.count() + bad.count() == raw.count()
    assert bad.where("reason IS NULL").count() == 0


def test_each_check_finds_a_planted_violation(spark):
    client = spark.createDataFrame(
        [
            ("1", "a@x", "Ann", None, None, dt.date(1990, 1, 1)),
            ("2", "a@x", None, "1" * 21, None, dt.date(1990, 1, 2)),
            ("2", "b@x", "Bob", None, None, dt.date(1990, 1, 3)),
            ("3", "A@x", "Cy", None, None, dt.date(1990, 1, 4)),
        ],
        schemas.CLIENT,
    )
    category = spark.createDataFrame([(1, "Uno"), (7, "Siete")], schemas.CATEGORY)
    ts = dt.datetime(2020, 1, 1, 9)
    item = spark.createDataFrame(
        [
            (ts, "I1", "1", ts, None, "01", "new", "me2"),
            (ts, "I1", "9", ts, None, "LC1", "new", "me2"),
        ],
        schemas.ITEM,
    )
    nulls = {(r[0], r[1]): r[2] for r in quality.check_not_null({"client": client, "item": item}).collect()}
    assert nulls[("client", "name")] == 1 and nulls[("client", "email")] == 0 and nulls[("item", "price")] == 2
    assert_same(quality.check_unique({"client": client}), [("client", "email", "a@x", 2)])
    assert_same(quality.key_violations(client, ["client_id"]), [("2", 2, 2)])
    assert_same(
        quality.check_foreign_key(item, client, category),
        [("item.seller_id", "9", 1), ("item.category_id", "LC1", 1)],
    )
    over = {(r[0], r[1]): r[3] for r in quality.check_types({"client": client}).collect()}
    assert over[("client", "cellphone")] == 1


def test_assign_category_ids(spark):
    category = spark.createDataFrame([(1, "Uno"), (7, "Siete")], schemas.CATEGORY)
    got = quality.assign_category_ids(category, ["Zeta", "Beta", "Uno", "Beta"])
    assert_same(got, [(1, "Uno", False), (7, "Siete", False), (8, "Beta", True), (9, "Zeta", True)])
    got = quality.assign_category_ids(category, ["Beta"], highest_issued=20)
    assert_same(got.where("is_new"), [(21, "Beta", True)])


def test_registering_new_categories_is_idempotent(spark, small_dir):
    if spark.catalog.tableExists("category"):
        spark.sql("DROP TABLE category")
    first = jobs.assign_category_ids(spark, small_dir)
    size = spark.table("category").count()
    assert size == first.count()
    jobs.assign_category_ids(spark, small_dir)
    assert spark.table("category").count() == size
    new = {r["category_name"]: r["category_id"] for r in first.where("is_new").collect()}
    stored = {
        r["category_name"]: r["category_id"] for r in spark.table("category").collect() if r["category_name"] in new
    }
    assert stored == new
