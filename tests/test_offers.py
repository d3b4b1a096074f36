"""Offers of one product against a direct version, over the collected documents and over made-up titles."""

from __future__ import annotations

from marketlens import jobs
from marketlens.plans.offers import competing_offers
from tests import brute
from tests.compare import assert_same


def _direct(details):
    products = {}
    for i, title, price, seller in details:
        if words := sorted(x for x in (title or "").lower().split(" ") if x):
            products.setdefault(tuple(words), []).append((i, price, seller))
    for group in products.values():
        prices = [p for _, p, _ in group if p is not None]
        for i, price, seller in group if len(group) > 1 else ():
            rank = None if price is None else 1 + sum(p < price for p in prices)
            yield i, min(group)[0], seller, price, len(group), min(prices, default=None), rank


def test_offers_over_collected_documents(spark, oracle_case):
    base, _ = oracle_case
    details = [(i, title, price, seller) for i, _, _, title, price, _, seller in brute.latest_item_details(base)]
    assert_same(jobs.competing_offers(spark, base), list(_direct(details)))


def test_titles_prices_and_ties(spark):
    # Made-up listings.
    details = [
        ("b", "Red  shoe", 5.0, 1), ("a", " shoe RED ", 5.0, 1), ("c", "red shoe", 7.5, 2), ("d", "shoe red", None, None),
        ("e", "red red shoe", 1.0, 1), ("f", "", 1.0, 1), ("g", "  ", 1.0, 1), ("h", None, 1.0, 1), ("i", "Caña", None, 1), ("j", "CAÑA", None, 1),
    ] + [(f"z{n:03}", "one popular thing", float(n % 7), n) for n in range(300)]
    found = competing_offers(spark.createDataFrame(details, "id string, title string, price double, seller_id long"))
    assert_same(found, list(_direct(details)))
    assert {r.id for r in found.where("product = 'a'").collect()} == set("abcd")
