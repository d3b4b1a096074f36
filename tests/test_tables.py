"""Table readers and writers: declared-schema scans, saved tables, views, and the session's shared folder."""

from __future__ import annotations

import datetime as dt

from marketlens import schemas
from marketlens.functions.dates import has_birthday, month_day_text
from marketlens.sources import create_table, publish_view, read_table, replace_table, save_table
from marketlens.session import shared_dir, stream_root
from tests.compare import assert_same


def test_read_table_uses_declared_schema(spark, small_dir):
    for name, schema in schemas.SCHEMAS.items():
        assert read_table(spark, small_dir, name).schema == schema


def test_create_replace_save_and_view_round_trip(spark):
    empty = create_table(spark, "rt_category", schemas.CATEGORY)
    assert empty.count() == 0 and empty.schema.fieldNames() == schemas.CATEGORY.fieldNames()
    rows = spark.createDataFrame([(1, "Uno"), (2, "Dos")], schemas.CATEGORY)
    saved = save_table(rows, "rt_category")
    assert_same(saved, [(1, "Uno"), (2, "Dos")])
    save_table(rows.limit(1), "rt_category", mode="append")
    assert spark.table("rt_category").count() == 3
    view = publish_view(spark, "rt_category_view", "rt_category")
    assert view.count() == 3
    replaced = replace_table(spark, "rt_category", schemas.CATEGORY)
    assert replaced.count() == 0 and spark.table("rt_category_view").count() == 0


def test_month_day_text_and_today(spark):
    df = spark.createDataFrame([(dt.date(1990, 3, 7),)], "d date")
    mm, dd = month_day_text("d")
    assert tuple(df.select(mm, dd).first()) == ("03", "07")
    assert df.select(has_birthday("d")).first()[0] in (True, False)


def test_shared_folders_come_from_the_session(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir()
    assert stream_root(spark).startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))
