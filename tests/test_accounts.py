"""Linked accounts: components of chains, hubs and random links, and the report against plain SQL."""

from __future__ import annotations

import random

import pytest

from marketlens import jobs
from marketlens.operators.components import connected_components
from marketlens.plans import accounts
from tests.compare import assert_matches_sql


def _components(links):
    group = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            both = group.setdefault(a, {a}) | group.setdefault(b, {b})
            group |= dict.fromkeys(both, both)
    return {(x, min(g)) for x, g in group.items()}


def _chain(n, seed):
    ids = [f"{i:04}" for i in range(n)]
    random.Random(seed).shuffle(ids)
    return list(zip(ids, ids[1:]))


LINKS = {
    "chain in order": [(f"{i:04}", f"{i + 1:04}") for i in range(300)],
    "shuffled chain": _chain(300, 1),
    "hub": [("0500", f"{i:04}") for i in range(1_000)] + [("0001", "a"), ("é", "a")],
    "random": [(str(random.Random(i).randrange(400)), str(random.Random(-i).randrange(400))) for i in range(1, 250)],
    "odd": [(None, "a"), ("b", None), ("c", "c"), ("d", "e"), ("e", "d"), ("d", "e")],
    "none": [],
}


@pytest.mark.parametrize("name", LINKS)
def test_connected_components(spark, name):
    found = connected_components(spark.createDataFrame(LINKS[name], "a string, b string")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _components(LINKS[name])


def test_linked_clients_match_sql(spark, oracle_case):
    base, con = oracle_case
    assert_matches_sql(jobs.linked_clients(spark, base), con, accounts.LINKED_CLIENTS_SQL)


def test_chains_and_a_common_number(spark):
    # Made-up accounts: each shares its address with the one before and its number with the one after; half share one number.
    chain = [(f"c{i:03}", f" Mail{i // 2}@x.test" if i % 2 else f"mail{i // 2}@X.test ", f"+{(i + 1) // 2}") for i in range(101)]
    crowd = [(f"p{i:03}", None, " 555 ") for i in range(200)]
    alone = [("z1", "", " "), ("z2", "", " "), ("z3", None, None)]
    found = accounts.linked_clients(spark.createDataFrame([*chain, *crowd, *alone], "client_id string, email string, cellphone string"))
    assert {tuple(r) for r in found.collect()} == {(c[0], "c000", 101) for c in chain} | {(c[0], "p000", 200) for c in crowd}


def test_self_dealing_orders_match_sql(spark, oracle_case):
    base, con = oracle_case
    assert_matches_sql(jobs.self_dealing_orders(spark, base), con, accounts.SELF_DEALING_ORDERS_SQL)
