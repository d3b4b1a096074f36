"""Hand-built edge cases for the rules the queries depend on."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import tempfile

import pytest

from marketlens import schemas
from marketlens.functions import json as J
from marketlens.plans import listings, sales, snapshots
from marketlens.sources.sinks import export_csv, read_csv_export
from tests.compare import assert_same

D = dt.datetime


def orders(spark, rows):
    """rows: (order_id, seller_id, created_at, category_id, price, quantity)."""
    full = [(o, "B" + o, s, t, "I1", c, "new", "me2", p, q) for o, s, t, c, p, q in rows]
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


def clients(spark, rows):
    """rows: (client_id, birth_date)."""
    return spark.createDataFrame(
        [(c, f"{c}@x", f"N{c}", None, None, b) for c, b in rows], schemas.CLIENT
    )


def test_threshold_is_strict_and_orders_not_units(spark):
    rows = [(f"a{i}", "A", D(2020, 1, 2), "1", 1.0, 5) for i in range(3)]
    rows += [(f"b{i}", "B", D(2020, 1, 2), "1", 1.0, 1) for i in range(2)]
    got = sales.birthday_top_sellers(
        clients(spark, [("A", dt.date(1990, 3, 1)), ("B", dt.date(1990, 3, 1))]), orders(spark, rows),
        "2020-03-01", "2020-01-01", "2020-01-31", threshold=2,
    )
    assert_same(got, [("A", dt.date(1990, 3, 1), 3)])


def test_end_day_counts_only_its_first_instant(spark):
    rows = [("x", "A", D(2020, 1, 31, 0, 0, 0), "1", 1.0, 1), ("y", "A", D(2020, 1, 31, 0, 0, 1), "1", 1.0, 1)]
    txn = orders(spark, rows)
    assert_same(sales.seller_sales_count(txn, "2020-01-01", "2020-01-31"), [("A", 1)])
    assert_same(sales.seller_sales_count(txn, "2020-01-01", "2020-01-31", whole_end_day=True), [("A", 2)])


def test_29_february_matches_only_itself(spark):
    c = clients(spark, [("A", dt.date(1992, 2, 29)), ("B", None)])
    txn = orders(spark, [])
    for as_of, want in [("2021-02-28", []), ("2021-03-01", []), ("2024-02-29", [("A", dt.date(1992, 2, 29), None)])]:
        assert_same(sales.birthday_sellers(c, txn, as_of, "2020-01-01", "2020-01-31", 0), want)


def test_birthday_left_join_and_peaks(spark):
    c = clients(spark, [("A", dt.date(1990, 5, 5)), ("B", dt.date(1990, 6, 6))])
    rows = [("1", "B", D(2020, 1, 2), "1", 1.0, 1), ("2", "B", D(2020, 1, 2), "1", 1.0, 1),
            ("2", "B", D(2020, 1, 2), "1", 1.0, 1)]
    txn = orders(spark, rows)
    assert_same(sales.birthday_sellers(c, txn, "2020-05-05", "2020-01-01", "2020-01-31", 1),
                [("A", dt.date(1990, 5, 5), None)])
    assert_same(sales.seller_peaks(txn, c, "2020-05-05", "2020-01-01", "2020-01-31", 1), [("B", 2, None)])


def test_category_text_matching(spark):
    category = spark.createDataFrame([(1, "Uno"), (2, "Dos")], schemas.CATEGORY)
    rows = [("a", "S", D(2020, 1, 2), "1", 2.0, 1), ("b", "S", D(2020, 1, 3), "01", 2.0, 1),
            ("c", "S", D(2020, 1, 4), "X1", 2.0, 1), ("d", "S", D(2021, 1, 4), " 1 ", None, 2),
            ("e", "Z", D(2020, 1, 4), None, 2.0, 1)]
    got = sales.monthly_category_sales(orders(spark, rows), category, clients(spark, [("S", None)]), "Uno")
    assert_same(got, [(1, "NS", "S", "2020-01", 1, 2.0, 1), (1, "NS", "S", "2020-01", 1, 2.0, 1),
                      (1, "NS", "S", "2021-01", 2, None, 1)])


def test_daily_close_rules(spark):
    def snap(t, seller, price):
        value = None if price is None else decimal.Decimal(price)
        return (t, "I1", seller, D(2019, 1, 1), value, "1", "new", "me2")

    rows = [snap(D(2020, 1, 1, 9), "A", 1), snap(D(2020, 1, 1, 23, 59, 59), "A", 2), snap(D(2020, 1, 2), "A", 3),
            snap(D(2020, 1, 1, 23, 59, 59), "B", 4), snap(D(2020, 1, 1, 23, 59, 59), "B", 5),
            snap(D(2020, 1, 4), "A", 3), snap(D(2020, 1, 5), "A", None), snap(D(2020, 1, 6), "A", 7)]
    item = spark.createDataFrame(rows, schemas.ITEM)
    closes = snapshots.last_price_per_day(item)
    assert_same(closes.select("datetime_ref", "seller_id", "price"), [
        (D(2020, 1, 1, 23, 59, 59), "A", 2), (D(2020, 1, 2), "A", 3), (D(2020, 1, 1, 23, 59, 59), "B", 5),
        (D(2020, 1, 4), "A", 3), (D(2020, 1, 5), "A", None), (D(2020, 1, 6), "A", 7)])
    changes = snapshots.daily_price_changes(item)
    assert_same(changes.select("seller_id", "day", "prev_day", "prev_price", "price"),
                [("A", dt.date(2020, 1, 2), dt.date(2020, 1, 1), 2, 3)])


def pages_df(spark, rows):
    """rows: (term, offset, payload)."""
    return spark.createDataFrame(
        [(t, o, 200, p, D(2020, 1, 1)) for t, o, p in rows], schemas.SEARCH_PAGES
    )


def page(n, start=0):
    return json.dumps({"results": [{"id": f"L{start + i}", "price": i} for i in range(n)]})


def test_paging_rules(spark):
    pages = pages_df(spark, [("a", 0, page(50)), ("a", 50, page(12, 50)), ("a", 100, page(50, 100)),
                             ("b", 0, page(50)), ("b", 100, page(50, 100)),
                             # made-up malformed bodies for the test: empty object, null results, cut-short text
                             ("c", 0, "{}"), ("d", 0, '{"results": null}'), ("e", 0, '{"results": [{"id": "x"'),
                             ("f", 0, page(50)), ("f", 50, page(50, 50))])
    acc = listings.accepted_pages(pages, 150).select("term", "page_offset", "n_results")
    assert_same(acc, [("a", 0, 50), ("a", 50, 12), ("b", 0, 50), ("c", 0, 0), ("d", 0, 0), ("e", 0, 0),
                      ("f", 0, 50), ("f", 50, 50)])
    terms = spark.createDataFrame([(1, "a"), (2, "f"), (3, "f"), (4, "none")], schemas.TERMS)
    got = listings.search_listings(terms, pages, 70).groupBy("term_no").count()
    assert_same(got, [(1, 62), (2, 70), (3, 70)])
    assert listings.search_listings(terms, pages, 0).count() == 0


def test_envelope_shapes_and_scalar_fields(spark):
    # made-up batch body for the test: envelopes with every body shape the collector can return
    payload = json.dumps([{"code": 200}, {"body": None}, {"body": "text"}, {"body": {}},
                          {"body": {"message": "not found", "error": "not_found", "status": 404, "cause": []}},
                          {"body": {"id": "L1", "a": 1, "b": "[x]", "c": None, "d": [], "e": {}, "price": 2.5}}])
    batches = spark.createDataFrame([(0, 200, payload, D(2020, 1, 1))], schemas.BATCH_RESPONSES)
    got = listings.listing_details(batches).select("pos", "id", "price", "scalars").collect()
    assert [r["pos"] for r in got] == [3, 4, 5] or sorted(r["pos"] for r in got) == [3, 4, 5]
    last = [r for r in got if r["pos"] == 5][0]
    assert last["scalars"] == {"id": "L1", "a": "1", "b": "[x]", "c": None, "price": "2.5"}
    assert last["price"] == 2.5


def test_duplicate_keys_keep_the_last_value(spark):
    df = spark.createDataFrame([('{"price": 1, "price": 2}',)], "p string")
    assert df.select(J.double_field(J.parse("p"), "price")).first()[0] == 2.0


def test_id_batches_sizes(spark):
    for n, batches in [(0, 0), (20, 1), (41, 3)]:
        pages = pages_df(spark, [("t", o, page(min(50, n - o), o)) for o in range(0, max(n, 1), 50)])
        terms = spark.createDataFrame([(1, "t")], schemas.TERMS)
        rows = sorted(listings.id_batches(terms, pages, 1000).collect())
        assert len(rows) == batches
        assert [r["n_ids"] for r in rows] == ([20] * (batches - 1) + [n - 20 * (batches - 1)] if batches else [])


def test_csv_round_trip_keeps_awkward_text(spark):
    # made-up values for the test: quotes, commas, line breaks and padding
    texts = ['a "quoted", text', "line\nbreak", "  padded  ", "", None, "plain"]
    df = spark.createDataFrame(
        [(i, t, float(i)) for i, t in enumerate(texts)], "index bigint, title string, price double"
    )
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    export_csv(df, path)
    back = read_csv_export(spark, path).select("index", "title").collect()
    got = {r["index"]: r["title"] for r in back}
    # An empty text and a null are both written as an empty field, so both read back as null.
    assert [got[i] for i in range(len(texts))] == texts[:3] + [None, None, "plain"]
    with open(sorted(p for p in (os.path.join(path, f) for f in os.listdir(path)) if p.endswith(".csv"))[0]) as fh:
        assert fh.readline() == ",title,price\n"


@pytest.mark.parametrize("cap", [0, 1])
def test_cap_zero_and_one(spark, cap):
    pages = pages_df(spark, [("a", 0, page(50)), ("a", 50, page(5, 50))])
    terms = spark.createDataFrame([(1, "a")], schemas.TERMS)
    assert listings.search_listings(terms, pages, cap).count() == cap


def test_payload_readers_are_strict_and_agree_with_failure_reasons(spark):
    # made-up malformed bodies for the test: single quotes, a NaN literal, cut-short text, a repeated key
    rows = [
        ("q", 0, "{'results': [{'id': 'x'}]}"),
        ("n", 0, '{"results": [{"id": "x", "price": NaN}]}'),
        ("t", 0, '{"results": [{"id": "x"}, {"id": "y"'),
        ("d", 0, '{"results": [{"id": "a"}], "results": [{"id": "b"}, {"id": "c"}]}'),
        ("m", 0, '{"results": [1, {"id": "z"}]}'),
    ]
    pages = pages_df(spark, rows)
    got = listings.search_results(pages).select("term", "pos", "id")
    assert_same(got, [("d", 0, "b"), ("d", 1, "c"), ("m", 0, None), ("m", 1, "z")])
    empty = spark.createDataFrame([], schemas.ITEM_RESPONSES)
    batches = spark.createDataFrame([], schemas.BATCH_RESPONSES)
    reasons = listings.failed_responses(pages, empty, batches).select("ref", "reason")
    assert_same(reasons, [("q|0", "broken"), ("n|0", "broken"), ("t|0", "broken")])


def test_repeated_keys_count_even_when_the_session_forbids_them(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    try:
        pages = pages_df(spark, [("d", 0, '{"results": [{"id": "a", "price": 1, "price": 2}]}')])
        assert_same(listings.search_results(pages).select("id", "price"), [("a", 2.0)])
    finally:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def test_ingest_reasons_name_each_broken_rule(spark):
    from marketlens.plans import ingest

    rows = [
        ("1", "a@x", "Ann", None, None, dt.date(1990, 1, 1)),
        ("1", "b@x", "Bea", None, None, dt.date(1990, 1, 2)),
        ("2", "c@x", None, "1" * 21, None, dt.date(1990, 1, 3)),
        ("3", "d@x", "Dan", None, None, dt.date(1990, 1, 4)),
        ("4", "d@x", "Dee", None, None, dt.date(1990, 1, 5)),
        ("5", "e@x", "Eve", None, None, dt.date(1990, 1, 6)),
        ("5", "e@x", "Eve", None, None, dt.date(1990, 1, 6)),
    ]
    good, bad = ingest.split_rows(spark.createDataFrame(rows, schemas.CLIENT), ingest.RULES["client"])
    assert_same(good.select("client_id"), [("5",)])
    reasons = {(r["client_id"], r["name"]): set(r["reason"].split(",")) for r in bad.collect()}
    assert reasons == {
        ("1", "Ann"): {"shared:client_id"},
        ("1", "Bea"): {"shared:client_id"},
        ("2", None): {"null:name", "too_long:cellphone"},
        ("3", "Dan"): {"shared:email"},
        ("4", "Dee"): {"shared:email"},
    }


def test_item_by_id_with_requested_ids(spark):
    # made-up lookup responses for the test: one good, one retried later, one failed
    responses = spark.createDataFrame(
        [
            ("L1", 200, '{"id": "L1", "title": "old", "seller_id": 7}', D(2020, 1, 1)),
            ("L1", 200, '{"id": "L1", "title": "new", "seller_id": 7.5}', D(2020, 1, 2)),
            ("L2", 404, '{"message": "not found"}', D(2020, 1, 1)),
            ("L3", 200, '{"id": "L3", "price": "12"}', D(2020, 1, 1)),
        ],
        schemas.ITEM_RESPONSES,
    )
    got = listings.item_by_id(responses, ["L1", "L1", "L2", "L9", "L3"])
    got = got.select("item_id", "title", "price", "seller_id")
    assert_same(got, [("L1", "new", None, None), ("L3", None, None, None)])
