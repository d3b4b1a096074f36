"""Readers of collected text: documents with trailing text, category keys, sketches and category ids."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from marketlens.functions import json as J
from marketlens.functions.keys import category_key
from marketlens.plans import listings
from marketlens.plans.quality import assign_category_ids


def test_text_after_a_document_makes_it_broken(spark):
    texts = ['{"results": [1, 2]}', '{"results": [1]} <html>', '{"results": [1]', "", None, "[1, 2] x", ' [3] ', "1, 2"]
    rows = spark.createDataFrame([(x,) for x in texts], "p string").select(
        J.parse("p").isNotNull(), F.size(J.object_array_field("p", "results")), F.size(J.array_text_elements("p"))
    )
    found = [tuple(None if x == -1 else x for x in r) for r in rows.collect()]
    broken = (False, None, None)
    assert found == [(True, 2, None), broken, broken, broken, broken, broken, (True, None, 1), broken]


def test_category_key_takes_digits_only(spark):
    texts = ["23", " 023 ", "23\n", "LC23", "", None]
    rows = spark.createDataFrame([(x,) for x in texts], "c string").select(category_key("c")).collect()
    assert [r[0] for r in rows] == [23, 23, None, None, None, None]


def test_category_ids_are_never_issued_twice(spark):
    schema = "category_id long, category_name string"
    category = spark.createDataFrame([(7, "known")], schema)
    new = lambda names, registered: {
        r.category_name: r.category_id for r in assign_category_ids(category, names, registered=registered).where("is_new").collect()
    }
    first = new(["x", "y"], None)
    assert first == {"x": 8, "y": 9}
    table = spark.createDataFrame([(7, "known"), (8, "x"), (9, "y")], schema)
    assert new(["z", "x"], table) == {"x": 8, "z": 10}


def test_numbers_keep_their_spelling(spark):
    text = '[{"body": {"a": 80.0, "b": 15999.90, "c": 1e3, "d": "x 7, \\"8\\" [9]", "e": true, "f": null, "g": -0, "a": 2.50}}]'
    batches = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1), 200, text)], "batch_no bigint, fetched_at timestamp_ntz, status int, payload string"
    )
    found = listings.listing_details(batches).first()["scalars"]
    assert found == {"a": "2.50", "b": "15999.90", "c": "1e3", "d": 'x 7, "8" [9]', "e": "true", "f": None, "g": "-0"}


def test_very_long_text_between_numbers(spark):
    text = '{"a": 1.0, "b": "' + 'word \\" ' * 200_000 + '", "c": 2.0}'
    quoted = spark.createDataFrame([(text,)], "t string").select(J.quote_numbers("t")).first()[0]
    assert quoted == text.replace("1.0", '"1.0"').replace("2.0", '"2.0"')
