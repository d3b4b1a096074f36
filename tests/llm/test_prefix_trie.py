"""The trie of conversation prefixes against a direct version, over many and few shards, and on odd rows."""

import hashlib
import random

import numpy as np
import pytest

from marketlens.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def direct(conversations):
    """Every node by following every conversation from every prefix."""
    members = {}
    for conv_id, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv_id, len(turns) == depth))
    out = []
    for node, who in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = {x[: len(node) + 1] for x in below} - {node}
        leaves = [x for x in below if not any(len(y) > len(x) and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(i) for i in sorted(i for i, end in who if end))
        parent = min(i for i, _ in members[node[:-1]]) if node else None
        out.append((min(who)[0], len(node), parent, len(who), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def _conversations(seed, n=150):
    # Made-up chat turns, few enough that many conversations share openings and some are equal.
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hi", "yes", "né", ""]))
    same = [turn() for _ in range(3)]
    rows = [(i, [turn() for _ in range(rng.randrange(5))] if rng.random() < 0.6 else same) for i in range(n)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_as_direct_version(spark, monkeypatch, shards):
    monkeypatch.setattr(prefix_trie, "IDS_A_ROW", 3)
    rows = _conversations(shards)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        found = prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert sorted((tuple(r) for r in found), key=repr) == direct(rows)


def test_perfect_hash():
    keys = np.random.default_rng(1).integers(0, 2**63, 10_000, dtype=np.uint64)
    table = prefix_trie.PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    assert len(prefix_trie.PerfectHash(keys[:0]).slots(keys[:0])) == 0


def test_prefixes_whose_first_codes_agree_stay_apart():
    high, low = np.array([5, 5, 5, 7], np.uint64), np.array([1, 2, 1, 1], np.uint64)
    n, slots = prefix_trie._numbered(high, low)
    assert n == 3 and slots[0] == slots[2] and len(set(slots.tolist())) == 3


def test_odd_rows(spark):
    # Made-up turns: missing numbers, roles, texts and ids, repeated rows, one long conversation.
    rows = [(1, None, None, "a"), (1, 0, "user", None), (1, 0, "user", None), (2, 0, None, "a"), (None, 0, "user", "x")]
    rows += [(3, i, "user", "again") for i in range(3_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)
    for clash in ("item", "turns", "depth", "high", "beside"):
        turns = turns.withColumn(clash, turns.conv_id)
    gathered = prefix_trie.gather_turns(turns)
    got = {r.conv_id: [tuple(x) for x in r.turns] for r in gathered.collect()}
    assert got == {1: [("", "a"), ("user", ""), ("user", "")], 2: [("", "a")], 3: [("user", "again")] * 3_000}
    beside = prefix_trie.gather_turns(turns, beside=turns.conv_id % 2)
    assert {r.conv_id: [tuple(x) for x in r.turns] for r in beside.collect()} == got
    found = {(r.conv_id, r.depth): r for r in prefix_trie.build_trie(gathered).collect()}
    assert len(found) == 3_004 and found[3, 0 + 1].n_leaves == 1 and found[1, 1].n_convs == 2
    empty = spark.createDataFrame([(4, None), (None, None), (5, []), (4, None)], SCHEMA)
    assert [tuple(r) for r in prefix_trie.build_trie(empty).collect()] == direct([(4, None), (5, []), (4, None)])
    assert prefix_trie.build_trie(empty.where("false")).collect() == []
