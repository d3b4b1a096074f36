"""Order forecasts: better than repeating the month before, complete, and blind to the future."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans.forecast import FADING, category_order_forecast
from marketlens.plans.sales import category_monthly_totals
from marketlens.sources.tables import read_tables
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_beats_the_month_before(spark, scale):
    found = jobs.category_order_forecast(spark, data_dir(scale))
    assert found.columns == ["category_id", "year_month", "actual", "forecast"]
    rows = found.collect()
    totals = category_monthly_totals(*read_tables(spark, data_dir(scale), "transactions", "category")).collect()
    orders = {(r.category_id, r.year_month): r.total_sells for r in totals}
    months = [f"{2021 + m // 12}-{m % 12 + 1:02}" for m in range(5, 13)]  # June 2021 to January 2022
    assert {(r.category_id, r.year_month) for r in rows} == {(c, m) for c, _ in orders for m in months[1:]} and len(rows) == 7 * len({c for c, _ in orders})
    own = before = 0
    for r in rows:
        assert r.forecast >= 0 and (r.actual is None) == (r.year_month == months[-1])
        if r.actual is not None:
            assert r.actual == orders.get((r.category_id, r.year_month), 0)
            own += (r.forecast - r.actual) ** 2
            before += (orders.get((r.category_id, months[months.index(r.year_month) - 1]), 0) - r.actual) ** 2
    assert math.sqrt(own) <= 0.9 * math.sqrt(before)


def test_later_orders_change_nothing(spark, small_dir):
    orders, category = read_tables(spark, small_dir, "transactions", "category")
    whole = {(r[0], r[1]): r.forecast for r in category_order_forecast(orders, category).collect()}
    # Without most orders from September 2021 on, and with the last one in December kept.
    late = orders.where("created_at < '2021-09-01' or created_at >= '2021-12-30'")
    known = {k: v for k, v in ((tuple(r[:2]), r.forecast) for r in category_order_forecast(late, category).collect()) if k[1] <= "2021-09"}
    assert known and all(math.isclose(v, whole[k], abs_tol=1e-9) for k, v in known.items())


def test_as_direct_version(spark):
    counts = {1: [31, 0, 62, 5, 9, 40], 2: [0, 3, 1, 0, 2, 0]}
    start = [dt.datetime(2020, m, 1) for m in range(1, 8)]
    days = [(b - a).days for a, b in zip(start, start[1:])] + [31]
    rows = [(f"{c}{m}{i}", str(c), start[m], 1, 1.0, "s") for c, own in counts.items() for m, n in enumerate(own) for i in range(n)]
    orders = spark.createDataFrame(rows, "order_id string, category_id string, created_at timestamp_ntz, quantity long, price double, seller_id string")
    category = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "category_id long, category_name string")
    found = {(r.category_id, r.year_month): (r.actual, r.forecast) for r in category_order_forecast(orders, category, n=3).collect()}

    def level(own, month, fade):
        weights = [(1 - fade) ** (month - 1 - i) for i in range(month)]
        return days[month] * sum(w * n / d for w, n, d in zip(weights, own, days)) / sum(weights) if month else 0.0

    error = lambda fade, month: sum((level(own, m, fade) - own[m]) ** 2 for own in counts.values() for m in range(month))
    want = {}
    for month in range(3, 7):
        fade = min(FADING, key=lambda x: (error(x, month), x))
        want |= {(c, f"2020-{month + 1:02}"): (own[month] if month < 6 else None, pytest.approx(level(own, month, fade))) for c, own in counts.items()}
    assert found == want
    assert category_order_forecast(orders.where(F.lit(False)), category).collect() == []
