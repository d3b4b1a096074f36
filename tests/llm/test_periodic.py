"""Periodic runs and the grammar behind them against direct versions, and on odd rows."""

import random

import numpy as np

from marketlens.llm import periodic
from marketlens.llm.grammar import extensions, recompress


def _sequence(rng):
    n, kinds = rng.randrange(1, 90), rng.choice([1, 2, 3, 9])
    words = [rng.randrange(kinds) for _ in range(n)]
    if rng.random() < 0.6:
        start = rng.randrange(n)
        period = rng.randrange(1, n - start + 1)
        words[start:] = [words[start + i % period] for i in range(n - start)]
    return words


def _runs(words, least):
    """All runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(2 * period, least):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_extensions_as_compared_word_by_word():
    rng = random.Random(8)
    for _ in range(400):
        words = [100, *_sequence(rng), 101]
        levels = recompress(np.array(words))
        pairs = [(i, j) for j in range(2, len(words)) for i in range(1, j)][:300]
        if pairs:
            a, b = map(np.array, zip(*pairs))
            after, before = extensions(levels, a, b), extensions(levels, a, b, back=True)
            for i, j, n, m in zip(a, b, after, before):
                assert words[i : i + n] == words[j : j + n] and words[i + n] != words[j + n]
                assert words[i - m : i] == words[j - m : j] and words[i - m - 1] != words[j - m - 1]


def test_runs_as_direct_version(spark, monkeypatch):
    monkeypatch.setattr(periodic, "LOOKUPS", 50)
    rng = random.Random(9)
    texts = {i: _sequence(rng) for i in range(300)}
    docs = spark.createDataFrame([(i, "\t ".join(map(str, x))) for i, x in texts.items()], "doc_id long, text string")
    for r in periodic.find_periodic_runs(docs.repartition(3), least=5).collect():
        words = texts[r.doc_id]
        want = _runs(words, 5)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), want), words
        assert r.collapsed == " ".join(str(x) for i, x in enumerate(words) if i not in gone)


def test_odd_rows(spark):
    long_text = "so " * 400_000 + "ends"
    rows = [(None, None), (1, ""), (2, " \n\t"), (3, "one"), (4, long_text), (4, "ab cd " * 6), (4, "ab cd " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    for clash in ("n_words", "runs", "collapsed", "start"):
        docs = docs.withColumn(clash, docs.doc_id + 1)
    found = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.find_periodic_runs(docs).collect())
    pair = ("4", 12, [(0, 12, 2)], "ab cd")
    assert found == [
        ("1", 0, [], ""), ("2", 0, [], ""), ("3", 1, [], "one"), pair, pair, ("4", 400_001, [(0, 400_000, 1)], "so ends"), ("None", 0, [], "")
    ]
    assert periodic.find_periodic_runs(docs.where("false")).collect() == []
