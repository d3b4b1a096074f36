"""The four declared tables loaded together, and the categories that listings turn out to have."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import pytest

from marketlens import jobs, schemas
from marketlens.plans import ingest, quality
from tests.compare import assert_matches_sql, assert_same


def test_counts_match_sql_and_tables_hold_them(spark, oracle_case):
    base, con = oracle_case
    found = jobs.load_declared_tables(spark, base)
    assert_matches_sql(found, con, ingest.load_declared_tables_sql())
    for r in found.collect():
        assert spark.table(f"{r.table_name}_quarantine").where("reason != ''").count() == r.quarantined
        if r.table_name != "category":  # may also hold registered categories
            assert spark.table(r.table_name).count() == r.loaded
    loaded = spark.table("item")
    assert loaded.join(spark.table("client"), loaded.seller_id == spark.table("client").client_id, "left_anti").isEmpty()
    assert_same(jobs.load_declared_tables(spark, base), found)


def test_a_refused_parent_refuses_its_snapshots(spark):
    ts, day = dt.datetime(2020, 1, 1), dt.date(1990, 1, 1)
    raw = {
        # Made-up clients; "2" lacks a name and is refused.
        "client": [("1", "a@x", "Ann", None, None, day), ("2", "b@x", None, None, None, day)],
        "category": [(1, "One"), (2, "Same"), (3, "Same")],
        "item": [(ts, f"I{i}", *row) for i, row in enumerate([("1", ts, 1, " 01", "new", "a"), ("2", ts, 1, "1", "new", "a"), ("9", ts, 1, "3", "new", "a"), ("1", ts, None, "LC1", "new", "a")])],
        "transactions": [],
    }
    raw["item"] = [(*x[:4], None if x[4] is None else decimal.Decimal(x[4]), *x[5:]) for x in raw["item"]]
    found = ingest.load_declared_tables({k: spark.createDataFrame(v, schemas.SCHEMAS[k]) for k, v in raw.items()})
    assert_same(found, [("client", 2, 1, 1), ("category", 3, 1, 2), ("item", 4, 1, 3), ("transactions", 0, 0, 0)])
    reasons = {r.item_id: r.reason for r in spark.table("item_quarantine").collect()}
    assert reasons == {"I1": "missing:seller_id", "I2": "missing:seller_id,missing:category_id", "I3": "null:price,missing:category_id"}


# Made-up clients: exact repeats with and without an id, reused ids and email addresses, a missing name.
CLIENTS = [
    ("1", "a@x", "Ann"), ("1", "a@x", "Ann"), ("2", "b@x", "Bob"), ("2", "b2@x", "Bob"), ("3", "c@x", "Cy"), ("4", "c@x", "Di"), ("5", None, "Ed"), ("6", None, "Flo"),
    (None, "g@x", "Gus"), (None, "g@x", "Gus"), (None, "h@x", "Hal"), ("7", "i@x", None), ("7", "i@x", None), ("8", "j@x", "Jo"), ("", "", ""), ("9", "b@x", "Kim"),
]


@pytest.mark.parametrize("many_repeats", [False, True])
def test_reasons_of_repeats_and_clashes(spark, monkeypatch, many_repeats):
    if many_repeats:
        monkeypatch.setattr(ingest, "fits_broadcast", lambda df: False)
    raw = spark.createDataFrame([(*r, None, None, dt.date(1990, 1, 1)) for r in CLIENTS], schemas.CLIENT)
    rows = set(CLIENTS)
    ids, emails = (collections.Counter(r[i] for r in rows if r[i] is not None) for i in (0, 1))
    want = []
    for r in rows:
        reasons = [f"null:{c}" for c, v in zip(("client_id", "email", "name"), r) if v is None and c in ingest.RULES["client"].required]
        reasons += ["shared:client_id"] * (ids[r[0]] > 1) + ["shared:email"] * (emails[r[1]] > 1)
        want.append((*r, ",".join(reasons) or None))
    assert_same(ingest.flag_rows(raw, ingest.RULES["client"]).select("client_id", "email", "name", "reason"), want)


def test_only_rows_with_repeated_keys_are_compared_whole(spark, monkeypatch):
    compared, distinct_rows = [], ingest.distinct_rows
    monkeypatch.setattr(ingest, "distinct_rows", lambda df: compared.append(df.count()) or distinct_rows(df))
    raw = spark.range(1_000).selectExpr("id category_id", "concat('c', id) category_name")
    raw = raw.unionByName(raw.where("category_id < 3"))
    assert ingest.flag_rows(raw, ingest.RULES["category"]).where("reason is null").count() == 1_000
    assert compared == [6]


def test_listing_categories_match_sql(spark, oracle_case):
    base, con = oracle_case
    assert_matches_sql(jobs.resolve_listing_categories(spark, base), con, quality.RESOLVE_LISTING_CATEGORIES_SQL)
