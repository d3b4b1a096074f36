"""Streaming jobs equal their batch queries once every row has arrived, whatever the micro-batch boundaries,
arrival order, repeats across batches, and a stop and restart halfway."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens import jobs, schemas
from marketlens.plans import listings, sales, snapshots
from marketlens.sources.tables import read_table
from marketlens.streaming import queries as S
from tests.compare import assert_same


def _split(src_dir: str, dst_dir: str, name: str, parts: int, seed: int) -> list[str]:
    """Write ``name`` as ``parts`` shuffled part files (plus one part that repeats some rows); return their paths
    in arrival order."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    rows = list(range(table.num_rows))
    rng = random.Random(seed)
    rng.shuffle(rows)
    repeats = rows[: max(1, len(rows) // 20)]
    chunks = [rows[i::parts] for i in range(parts)] + [repeats]
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        paths.append((os.path.join(folder, f"part-{i:03d}.parquet"), table.take(chunk)))
    return paths


def _stream_in_two_runs(base_src, names, start, seed=7, parts=5):
    """Stage half of each table's files, run the stream until caught up, stage the rest, run again."""
    stage = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    files = {n: _split(base_src, stage, n, parts, seed) for n in names}
    for n, fs in files.items():
        for path, tbl in fs[: len(fs) // 2]:
            pq.write_table(tbl, path)
    for q in start(stage, out):
        q.awaitTermination()
    for n, fs in files.items():
        for path, tbl in fs[len(fs) // 2:]:
            pq.write_table(tbl, path)
    for q in start(stage, out):
        q.awaitTermination()
    return out


@pytest.fixture(scope="module")
def src():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _one(q):
    return [q]


def test_stream_last_price_per_day(spark, src):
    out = _stream_in_two_runs(
        src, ["item"], lambda d, o: _one(S.start_last_price_per_day(S.read_stream(spark, d, "item", 1), o))
    )
    assert_same(S.read_last_price_per_day(spark, out), snapshots.last_price_per_day(read_table(spark, src, "item")))


def test_stream_dedup_transactions(spark, src):
    out = _stream_in_two_runs(
        src, ["transactions"],
        lambda d, o: _one(S.start_dedup_transactions(S.read_stream(spark, d, "transactions", 1), o)),
    )
    want = sales.dedup_transactions(read_table(spark, src, "transactions"))
    assert_same(S.read_dedup_transactions(spark, out), want)


def test_stream_seller_daily_sales(spark, src):
    out = _stream_in_two_runs(
        src, ["transactions"],
        lambda d, o: _one(S.start_seller_daily_sales(S.read_stream(spark, d, "transactions", 1), o)),
    )
    rows = read_table(spark, src, "transactions").distinct()
    want = rows.groupBy("seller_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).cast("double").alias("revenue"),
    )
    assert_same(S.read_seller_daily_sales(spark, out), want)


def test_state_is_looked_up_once_for_each_row(spark, src, tmp_path):
    query = S.start_seller_daily_sales(S.read_stream(spark, src, "transactions"), str(tmp_path))
    query.awaitTermination()
    lookups = [op.customMetrics["rocksdbGetCount"] for p in query.recentProgress for op in p.stateOperators]
    assert 0 < sum(lookups) <= 2 * read_table(spark, src, "transactions").count()  # for repeats, and for the totals


def test_stream_seller_daily_sales_of_odd_rows(spark, tmp_path):
    """Missing sellers, times and prices have totals too; a repeat in a later batch counts once."""
    ts = dt.datetime(2020, 1, 1, 23, 59, 59, 999_999)
    kind = schemas.SCHEMAS["transactions"]
    row = lambda **x: tuple(x.get(f.name) for f in kind.fields)
    rows = [row(order_id="1", seller_id="a", created_at=ts, quantity=2), row(order_id="2", created_at=ts, price=1.5, quantity=2), row(order_id="3", seller_id="a", quantity=1), row()]
    folder = str(tmp_path / "in/transactions.parquet")
    for batch in (rows, rows[:2] + [row(order_id="4", seller_id="a", created_at=ts, price=2.0, quantity=1)], []):
        spark.createDataFrame(batch, kind).coalesce(1).write.mode("append").parquet(folder)
        S.start_seller_daily_sales(S.read_stream(spark, str(tmp_path / "in"), "transactions"), str(tmp_path / "out")).awaitTermination()
    day = ts.date()
    want = [("a", day, 2, 3, 2.0), (None, day, 1, 2, 3.0), ("a", None, 1, 1, None), (None, None, 1, None, None)]
    assert_same(S.read_seller_daily_sales(spark, str(tmp_path / "out")), want)


def test_stream_monthly_category_sales(spark, src):
    category, client = read_table(spark, src, "category"), read_table(spark, src, "client")
    out = _stream_in_two_runs(
        src, ["transactions"],
        lambda d, o: _one(S.start_monthly_category_sales(
            S.read_stream(spark, d, "transactions", 1), category, jobs.CATEGORY_NAME, o)),
    )
    want = sales.monthly_category_sales(read_table(spark, src, "transactions"), category, client, jobs.CATEGORY_NAME)
    assert_same(S.read_monthly_category_sales(spark, out, client), want)


def test_stream_search_results(spark, src):
    out = _stream_in_two_runs(
        src, ["search_pages"],
        lambda d, o: _one(S.start_search_results(S.read_stream(spark, d, "search_pages", 1), o)),
    )
    assert_same(S.read_search_results(spark, out), listings.search_results(read_table(spark, src, "search_pages")))


def test_stream_listing_details(spark, src):
    out = _stream_in_two_runs(
        src, ["batch_responses"],
        lambda d, o: list(S.start_listing_details(S.read_stream(spark, d, "batch_responses", 1), o)),
    )
    batches = read_table(spark, src, "batch_responses")
    assert_same(S.read_listing_details(spark, out), listings.listing_details(batches))
    want_rejects = listings.failed_responses(
        read_table(spark, src, "search_pages").limit(0), read_table(spark, src, "item_responses").limit(0), batches
    )
    assert_same(S.read_listing_rejects(spark, out), want_rejects)


def test_stream_failed_responses(spark, src):
    names = ["search_pages", "item_responses", "batch_responses"]
    out = _stream_in_two_runs(
        src, names,
        lambda d, o: _one(S.start_failed_responses(*[S.read_stream(spark, d, n, 1) for n in names], o)),
    )
    want = listings.failed_responses(*[read_table(spark, src, n) for n in names])
    assert_same(S.read_failed_responses(spark, out), want)


def test_stream_item_validation(spark, src):
    out = _stream_in_two_runs(
        src, ["item"], lambda d, o: _one(S.start_item_validation(S.read_stream(spark, d, "item", 1), o))
    )
    items = read_table(spark, src, "item").distinct()
    missing = " OR ".join(f"{c} IS NULL" for c in items.columns)
    long = " OR ".join(f"char_length({c}) > {n}" for c, n in schemas.MAX_LENGTH["item"].items())
    want = items.selectExpr("*", f"CASE WHEN {missing} THEN 'null_value' WHEN {long} THEN 'too_long' END AS reason")
    assert_same(S.read_validated_items(spark, out), want.where("reason IS NULL").drop("reason"))
    assert_same(S.read_item_quarantine(spark, out), want.where("reason IS NOT NULL"))


def test_compaction_keeps_the_result(spark, src):
    """Compact after the first half has streamed in; the final table still equals the batch query."""
    stage = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    files = _split(src, stage, "search_pages", 6, 11)
    for path, tbl in files[:3]:
        pq.write_table(tbl, path)
    S.start_search_results(S.read_stream(spark, stage, "search_pages", 1), out).awaitTermination()
    assert S.compact_if_due(spark, "search_results", out, min_epochs=1) is not None
    assert S.compact_if_due(spark, "search_results", out, min_epochs=1) is None
    assert_same(S.read_search_results(spark, out), listings.search_results(
        spark.read.schema(read_table(spark, src, "search_pages").schema).parquet(
            *[p for p, _ in files[:3]])))
    for path, tbl in files[3:]:
        pq.write_table(tbl, path)
    S.start_search_results(S.read_stream(spark, stage, "search_pages", 1), out).awaitTermination()
    assert_same(S.read_search_results(spark, out), listings.search_results(read_table(spark, src, "search_pages")))
