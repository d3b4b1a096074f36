"""Snapshots from collected documents, and the requests for what is missing, against direct versions."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from marketlens import jobs
from marketlens.plans import recollect
from marketlens.schemas import ITEM
from tests import brute
from tests.compare import assert_same
from tests.conftest import data_dir


def _snapshot(fetched_at, doc):
    """A document, parsed with numbers as their text in a list, as a snapshot."""
    text = lambda d, k: d[k] if isinstance(d, dict) and isinstance(d.get(k), str) else None
    number = doc["price"][0] if isinstance(doc.get("price"), list) and len(doc["price"]) == 1 else None
    price = Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP) if number else None
    seller = doc["seller_id"][0] if isinstance(doc.get("seller_id"), list) and len(doc["seller_id"]) == 1 else ""
    written = re.match(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)", text(doc, "date_created") or "")
    return (
        fetched_at, text(doc, "id"), seller if re.fullmatch(r"-?\d+", seller) else None,
        dt.datetime.fromisoformat(written[1]) if written else None, price if price is None or abs(price) < 10**8 else None,
        text(doc, "category_id"), text(doc, "condition"), text(doc.get("shipping"), "mode"),
    )


def _documents(base):
    load = lambda text: json.loads(text, parse_int=lambda x: [x], parse_float=lambda x: [x])
    for r in brute._records(brute.load(base, "item_responses")):
        if r["status"] == 200 and isinstance(brute.parse(r["payload"]), dict):
            yield r["fetched_at"], load(r["payload"])
    for r in brute._ok_batches(base):
        for e in load(r["payload"]):
            if isinstance(e, dict) and isinstance(e.get("body"), dict):
                yield r["fetched_at"], e["body"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_snapshots_from_responses(spark, scale):
    base = data_dir(scale)
    want = {x for at, doc in _documents(base) if (x := _snapshot(at, doc))[1] is not None}
    good = jobs.snapshots_from_responses(spark, base)
    assert good.columns == ITEM.fieldNames() and good.schema["price"].dataType == ITEM["price"].dataType
    bad = spark.table("item_quarantine").drop("reason")
    assert good.count() > 0 and spark.table("item").count() == good.count()
    assert_same(good.unionByName(bad), want)


def test_odd_documents(spark):
    # Made-up documents with values of the wrong type, size or form.
    docs = [
        '{"id": "a", "price": 1.005, "price": 2.675, "seller_id": 12345678901234567890, "date_created": "2020-02-30T00:00:00Z"}',
        '{"id": "b", "price": 123456789.5, "seller_id": 7.5, "date_created": "2020-02-03T04:05:06.789-03:00", "shipping": "fast"}',
        '{"id": "c", "price": "9", "seller_id": "9", "date_created": 20200203, "shipping": {"mode": 1}, "category_id": 4}',
        '{"id": "d", "price": -1.255e1, "shipping": {"mode": "me2"}}', '{"id": 5}', '[{"id": "e"}]', '{"id": "f"}]', '{"id":"g"},"~"],[1', None,
    ]
    at = dt.datetime(2020, 5, 1)
    rows = [("x", 200, at, p) for p in docs] + [("x", 404, at, docs[0])]
    single = spark.createDataFrame(rows, "item_id string, status int, fetched_at timestamp_ntz, payload string")
    batches = spark.createDataFrame([], "batch_no long, status int, fetched_at timestamp_ntz, payload string")
    found = {r.item_id: tuple(r)[2:] for r in recollect.snapshots_from_responses(single, batches).collect()}
    assert found == {
        "a": ("12345678901234567890", None, Decimal("2.68"), None, None, None),
        "b": (None, dt.datetime(2020, 2, 3, 4, 5, 6, 789_000), None, None, None, None),
        "c": (None,) * 6,
        "d": (None, None, Decimal("-12.55"), None, None, "me2"),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_recollection_requests(spark, scale):
    base, cap, size = data_dir(scale), jobs.LISTING_CAP, 20
    pages, terms = brute.counted_pages(base), {r["term"] for r in brute._records(brute.load(base, "terms"))}
    want = []
    for term in terms:
        for offset in range(0, cap, 50):
            results = brute.results_of(pages[term, offset]["payload"]) if (term, offset) in pages else None
            if results is None:
                want.append(("search", term, offset, None))
            if results is None or len(results) < 50:
                break
    known, ids = brute.details_by_id(base), []
    for _, _, i in sorted((r[0], r[2], r[5]) for r in brute.search_listings(base, cap) if r[5] is not None):
        if i not in known and i not in ids:
            ids.append(i)
    want += [("items", None, None, ",".join(ids[i : i + size])) for i in range(0, len(ids), size)]
    assert {x[0] for x in want} == {"search", "items"} or scale == "sf0.001"
    assert_same(jobs.recollection_requests(spark, base), want)
