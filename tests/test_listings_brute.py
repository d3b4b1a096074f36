"""The listing job against brute-force Python versions over the same collected responses."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketlens import jobs
from marketlens.plans import listings
from marketlens.sources.tables import read_table
from tests import brute
from tests.compare import assert_same, spark_rows

CAP = jobs.LISTING_CAP


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def base(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_search_results(spark, base):
    assert_same(jobs.search_results(spark, base), brute.search_results(base))


@pytest.mark.parametrize("cap", [0, 50, 70, 150, 1000])
def test_accepted_pages(spark, base, cap):
    pages = read_table(spark, base, "search_pages")
    want = [r[:4] for r in brute.accepted_pages(base, cap)]
    assert_same(listings.accepted_pages(pages, cap), want)


@pytest.mark.parametrize("cap", [0, 50, 70, 150])
def test_search_listings(spark, base, cap):
    terms, pages = read_table(spark, base, "terms"), read_table(spark, base, "search_pages")
    assert_same(listings.search_listings(terms, pages, cap), brute.search_listings(base, cap))


def test_listing_details(spark, base):
    got = [tuple(r[:7]) + (repr(sorted(r["scalars"].items())),) for r in jobs.listing_details(spark, base).collect()]
    want = [tuple(r[:7]) + (repr(sorted(r[7].items())),) for r in brute.listing_details(base)]
    assert_same(got, want)
    rejects = [r for r in brute.failed_responses(base) if r[0] == "batch_responses"]
    assert_same(spark.table("listing_details_rejects"), rejects)


def test_listed_item_details(spark, base):
    assert_same(jobs.listed_item_details(spark, base), brute.listed_item_details(base, CAP))


def test_listing_coverage_complements_details(spark, base):
    listed = {(r[0], r[2]) for r in brute.search_listings(base, CAP)}
    detailed = {(r[0], r[1]) for r in brute.listed_item_details(base, CAP)}
    got = {(r[0], r[1]) for r in spark_rows(jobs.listing_coverage(spark, base))}
    assert got == listed - detailed


def test_item_by_id(spark, base):
    assert_same(jobs.item_by_id(spark, base), brute.item_by_id(base))


def test_failed_responses(spark, base):
    assert_same(jobs.failed_responses(spark, base), brute.failed_responses(base))


def test_id_batches_rebuild_the_id_list(spark, base):
    ids = brute.id_list(base, CAP)
    rows = sorted(spark_rows(jobs.id_batches(spark, base)))
    assert [r[0] for r in rows] == list(range(len(rows)))
    assert all(r[2] == 20 for r in rows[:-1]) and (not rows or 1 <= rows[-1][2] <= 20)
    assert ",".join(r[1] for r in rows).split(",") == ids if ids else rows == []


def test_listings_by_many_terms(spark, base):
    per_id = {}
    for term_no, _, _, _, _, i, *_ in brute.search_listings(base, CAP):
        if i is not None:
            per_id.setdefault(i, []).append(term_no)
    want = [(i, len(set(t)), len(t), min(t)) for i, t in per_id.items() if len(set(t)) >= 2]
    assert_same(jobs.listings_by_many_terms(spark, base), want)


def test_result_counts(spark, base):
    accepted = brute.accepted_pages(base, CAP)
    listed = brute.search_listings(base, CAP)
    want = []
    for t in brute._records(brute.load(base, "terms")):
        pages = [a for a in accepted if a[0] == t["term"]]
        want.append((t["term_no"], t["term"], len(pages), sum(a[2] for a in pages),
                     sum(1 for r in listed if r[0] == t["term_no"])))
    assert_same(jobs.result_counts(spark, base), want)


def test_term_price_summary(spark, base):
    listed = brute.search_listings(base, CAP)
    det = brute.listed_item_details(base, CAP)
    want = []
    for t in brute._records(brute.load(base, "terms")):
        mine = [d for d in det if d[0] == t["term_no"]]
        prices = brute.finite_prices(mine, 4)
        want.append((t["term_no"], t["term"], sum(1 for r in listed if r[0] == t["term_no"]), len(mine),
                     len(prices), min(prices) if prices else None, max(prices) if prices else None,
                     sum(prices) / len(prices) if prices else None))
    assert_same(jobs.term_price_summary(spark, base), want)


def test_histogram_matches_numpy(spark, base):
    prices = brute.finite_prices(brute.listed_item_details(base, CAP), 4)
    got = sorted(spark_rows(jobs.price_histogram(spark, base)))
    counts, edges = np.histogram(prices, bins=30)
    assert [r[3] for r in got] == list(counts)
    assert sum(r[3] for r in got) == len(prices)
    assert got[-1][2] == max(prices)
    for r, lo in zip(got, edges[:-1]):
        assert math.isclose(r[1], lo, rel_tol=1e-12, abs_tol=1e-9)


def test_density_matches_formula(spark, base):
    prices = np.array(brute.finite_prices(brute.listed_item_details(base, CAP), 4))
    n, s = len(prices), prices.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(prices.min(), prices.max(), 200)
    dens = np.exp(-0.5 * ((grid[:, None] - prices[None, :]) / h) ** 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    w = (prices.max() - prices.min()) / 30
    got = sorted(spark_rows(jobs.price_density(spark, base)))
    assert len(got) == 200
    for (i, x, d, sc), gx, gd in zip(got, grid, dens):
        assert math.isclose(x, gx, rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(d, gd, rel_tol=1e-9, abs_tol=1e-300)
        assert math.isclose(sc, gd * n * w, rel_tol=1e-9, abs_tol=1e-300)


def test_category_rankings(spark, base):
    det = brute.listed_item_details(base, CAP)
    counts, prices = {}, {}
    for r in det:
        if r[5] is None:
            continue
        counts[r[5]] = counts.get(r[5], 0) + 1
        if r[4] is not None and math.isfinite(r[4]):
            prices.setdefault(r[5], []).append(r[4])
        else:
            prices.setdefault(r[5], [])
    means = {c: (sum(p) / len(p) if p else None) for c, p in prices.items()}
    assert_same(jobs.category_counts(spark, base), list(counts.items()))
    assert_same(jobs.category_mean_price(spark, base), list(means.items()))
    by_count = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert_same(jobs.top_categories_by_count(spark, base), [(i + 1, c, n) for i, (c, n) in enumerate(by_count)])
    by_price = sorted(means.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0].encode()))[:10]
    assert_same(jobs.top_categories_by_price(spark, base), [(i + 1, c, m) for i, (c, m) in enumerate(by_price)])


def test_export_round_trip(spark, base):
    got = jobs.export_item_csv(spark, base)
    want = sorted(brute.listed_item_details(base, CAP), key=lambda r: (r[0], r[1]))
    assert_same(got, [(i, r[2], r[3], r[4], r[5]) for i, r in enumerate(want)])


def test_listing_price_report(spark, base):
    got = {}
    for section, position, label, value in spark_rows(jobs.listing_price_report(spark, base)):
        got.setdefault(section, {})[position] = (label, value)
    det = brute.listed_item_details(base, CAP)
    prices = np.array(brute.finite_prices(det, 4))
    counts, edges = np.histogram(prices, bins=30)
    assert [v for _, (_, v) in sorted(got["histogram"].items())] == list(counts)
    h = prices.std(ddof=1) * len(prices) ** -0.2
    grid = np.linspace(prices.min(), prices.max(), 200)
    kernel = np.exp(-0.5 * ((grid[:, None] - prices[None, :]) / h) ** 2).sum(axis=1)
    curve = kernel / (h * math.sqrt(2 * math.pi)) * (edges[1] - edges[0])
    found = [got["density"][i] for i in sorted(got["density"])]
    assert np.allclose([float(x) for x, _ in found], grid) and np.allclose([d for _, d in found], curve)
    per_category = {}
    for r in det:
        if r[5] is not None:
            per_category.setdefault(r[5], []).append(r[4])
    most = sorted(per_category.items(), key=lambda kv: (-len(kv[1]), kv[0].encode()))[:10]
    assert got["top_categories_by_count"] == {i: (c, len(p)) for i, (c, p) in enumerate(most, 1)}
    means = {c: np.mean(f) for c, p in per_category.items() if (f := [x for x in p if x is not None and math.isfinite(x)])}
    dearest = sorted(means.items(), key=lambda kv: -kv[1])[:10]
    found = [v for _, (_, v) in sorted(got["top_categories_by_price"].items())]
    assert np.allclose([v for v in found if v is not None], [m for _, m in dearest])


def test_latest_item_details(spark, base):
    assert_same(jobs.latest_item_details(spark, base), brute.latest_item_details(base))


def test_records_to_table_has_one_column_per_scalar_key(spark, base):
    df = jobs.records_to_table(spark, base)
    assert df.columns[:2] == ["source", "fetched_at"]
    assert set(df.columns[2:]) == brute.document_keys(base)
    assert df.columns[2:] == sorted(df.columns[2:])
    types = dict(df.dtypes)
    assert types["price"] == "double" and types["seller_id"] == "bigint" and types["title"] == "string"
