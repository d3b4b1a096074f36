"""Listings over time: every report against plain SQL, and busy listings and odd times against direct versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marketlens import jobs
from marketlens.operators.periods import join_last_before, periods
from marketlens.plans import history
from tests.compare import assert_matches_sql

REPORTS = [
    (jobs.listing_history, history.LISTING_HISTORY_SQL),
    (jobs.price_change_effect, history.PRICE_CHANGE_EFFECT_SQL.format(window=jobs.EFFECT_DAYS)),
    (jobs.sale_price_vs_last_snapshot, history.SALE_PRICE_VS_LAST_SNAPSHOT_SQL),
    (jobs.discount_check, history.DISCOUNT_CHECK_SQL.format(window=jobs.DISCOUNT_DAYS)),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[x[0].__name__ for x in REPORTS])
def test_report_matches_sql(spark, oracle_case, job, sql):
    base, con = oracle_case
    assert_matches_sql(job(spark, base), con, sql)


def _states(seed, n=400):
    """Times of one busy key and a few quiet ones, with a state that often stays the same."""
    rng = random.Random(seed)
    rows = {}
    for _ in range(n):
        at = dt.datetime(2020, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 12))
        rows[rng.choice(["busy"] * 5 + ["quiet", None]), at] = rng.choice([1, 1, 1, 2, None])
    return [(k, at, state) for (k, at), state in rows.items()]


def test_periods(spark):
    rows = _states(1)
    found = periods(spark.createDataFrame(rows, "k string, at timestamp_ntz, state int"), ["k"], "at", ["state"]).collect()
    want = []
    for key in {r[0] for r in rows}:
        own = []
        for _, at, state in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            if own and own[-1][2] == state:
                own[-1][3] += 1
            else:
                own.append([key, at, state, 1])
        want += [(k, at, until, state, n) for (k, at, state, n), until in zip(own, [*(x[1] for x in own[1:]), None])]
    assert {tuple(r) for r in found} == set(want) and len(found) == len(want)


def test_join_last_before(spark):
    states, events = _states(2), [(k, at, i) for i, (k, at, _) in enumerate(_states(3))] + [("new", dt.datetime(2020, 1, 3), -1), ("busy", None, -2)]
    found = join_last_before(
        spark.createDataFrame(events, "k string, at timestamp_ntz, event int"),
        spark.createDataFrame(states, "k string, seen timestamp_ntz, state int"), ["k"], "at", "seen", ["state"],
    )
    assert found.columns == ["k", "at", "event", "seen", "state"]
    want = set()
    for k, at, event in events:
        before = [(seen, state) for key, seen, state in states if at and key == k and seen <= at]
        want.add((k, at, event, *max(before, key=lambda x: x[0], default=(None, None))))
    rows = found.collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(events)
