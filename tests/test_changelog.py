"""Change-log result tables: newest epoch per unit wins, empty new versions delete, re-run batches are idempotent,
and compaction keeps what reads return."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.streaming.changelog import AppendLog, ChangelogTable
from tests.compare import assert_same

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("pos", T.IntegerType()),
                       T.StructField("v", T.StringType())])


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_newest_epoch_per_unit_wins_and_empty_versions_delete(spark):
    table = ChangelogTable(tempfile.mkdtemp(prefix="log-") + "/t", ["k"], SCHEMA)
    assert table.read(spark).count() == 0
    table.write(_rows(spark, [("a", 0, "a0"), ("a", 1, "a1"), ("b", 0, "b0")]), 0)
    table.write(_rows(spark, [("a", 0, "a0-new")]), 1)
    table.write(_rows(spark, [("b", None, None)]), 2, marker=F.col("pos").isNull())
    assert_same(table.read(spark), [("a", 0, "a0-new")])
    table.write(_rows(spark, [("a", 0, "a0-new")]), 1)
    assert_same(table.read(spark), [("a", 0, "a0-new")])
    assert table.epochs_since_base(spark) == 3
    assert table.compact(spark) == 2
    assert table.epochs_since_base(spark) == 0
    table.write(_rows(spark, [("c", 0, "c0")]), 3)
    assert_same(table.read(spark), [("a", 0, "a0-new"), ("c", 0, "c0")])


def test_append_log_rewrites_a_rerun_batch(spark):
    log = AppendLog(tempfile.mkdtemp(prefix="log-") + "/t", SCHEMA)
    log.write(_rows(spark, [("a", 0, "x")]), 0)
    log.write(_rows(spark, [("b", 0, "y")]), 1)
    log.write(_rows(spark, [("b", 0, "y")]), 1)
    assert_same(log.read(spark), [("a", 0, "x"), ("b", 0, "y")])


def test_an_unfinished_base_is_never_read(spark):
    """A compaction that stopped while its files were being written leaves part of the rows behind."""
    path = tempfile.mkdtemp(prefix="log-") + "/t"
    table = ChangelogTable(path, ["k"], SCHEMA)
    table.write(_rows(spark, [("a", 0, "a0"), ("b", 0, "b0")]), 0)
    partial = _rows(spark, [("a", 0, "a0")]).withColumn("_marker", F.lit(False))
    partial.write.parquet(f"{path}/_base/upto=0")
    assert table.latest_base(spark) is None
    assert_same(table.read(spark), [("a", 0, "a0"), ("b", 0, "b0")])
    assert table.compact(spark) == 0 and table.latest_base(spark) == 0
    assert_same(table.read(spark), [("a", 0, "a0"), ("b", 0, "b0")])
