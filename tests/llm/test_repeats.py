"""Repeated strings and passages against direct versions that look at every window."""

import random
import re

import numpy as np
import pytest

from marketlens.llm import repeats, suffix_arrays, superkmers
from marketlens.llm import text as tx


def _removed(units_of, docs, size):
    """For (id, text) in order of ids: the units, and which of them a window covers that also starts earlier."""
    seen, out = set(), []
    for units in (units_of(text) for _, text in docs):
        gone = [False] * len(units)
        for i in range(len(units) - size + 1):
            window = tuple(units[i : i + size])
            if window in seen:
                gone[i : i + size] = [True] * size
            seen.add(window)
        out.append((units, gone))
    return out


def _corpus(seed=1):
    rng = random.Random(seed)
    words = ["a", "of", "the", "naïve", "\x00z", "kilo", "ß", "12", "zebra", "quick,"]
    passage = " ".join(rng.choices(words, k=60))
    docs = [(0, None), (1, ""), (2, "one"), (3, "x y " * 300), (4, "\x00" * 250), (5, "ab" * 130)]
    for i in range(6, 60):
        text = rng.choice([" ", "\n", " \t"]).join(rng.choices(words, k=rng.randrange(90)))
        if rng.random() < 0.6:
            at = rng.randrange(len(passage) // 2)
            text += " " + passage[at : at + rng.randrange(len(passage))] + rng.choice([" ", "\n"]) + "end"
        docs.append((i, text))
    docs += [(60, docs[20][1]), (61, docs[20][1]), (62, "x y " * 200)]
    return docs


@pytest.fixture(params=[2_000, 2], ids=["whole buckets", "split buckets"])
def parts(request, monkeypatch):
    monkeypatch.setattr(repeats, "PIECES_PER_PART", request.param)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 200 if request.param == 2 else 1 << 19)


def _frame(spark, docs, schema="doc_id long, text string"):
    return spark.createDataFrame(docs, schema).repartition(5)


def test_strings(spark, parts):
    docs = _corpus()
    got = {r.doc_id: r for r in suffix_arrays.drop_repeated_strings(_frame(spark, docs), size=40).collect()}
    assert len(got) == len(docs)
    for (i, _), (data, gone) in zip(docs, _removed(lambda t: (t or "").encode(), docs, 40), strict=True):
        assert bytes(got[i].kept) == bytes(b for b, x in zip(data, gone) if not x), i
        assert got[i].n_bytes == len(data)
        inside = {p for a, b in got[i].spans for p in range(a, b)}
        assert inside == {p for p, x in enumerate(gone) if x}
        assert all(a[1] < b[0] for a, b in zip(got[i].spans, got[i].spans[1:]))


def test_passages(spark, parts):
    docs = _corpus(2)
    got = {r.doc_id: r for r in superkmers.drop_repeated_passages(_frame(spark, docs), size=7).collect()}
    assert len(got) == len(docs)
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    for (i, _), (words, gone) in zip(docs, _removed(split, docs, 7), strict=True):
        assert got[i].kept == " ".join(w for w, x in zip(words, gone) if not x), i
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone))


def test_a_passage_in_all_documents_gathers_nowhere(spark, monkeypatch):
    """The windows at its edges differ in every document, and no step compares all of them at once."""
    monkeypatch.setattr(repeats, "PIECES_PER_PART", 50)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1)
    rng = random.Random(9)
    own = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(7))
    passage = own() + own()
    docs = _frame(spark, [(i, f"{own()} {passage} {own()}") for i in range(6_000)])
    too_large = spark.sparkContext.accumulator(0)

    def compare(data, offsets, size):
        too_large.add(int(len(offsets) > 3_000))
        return suffix_arrays.merged(data, offsets, size)

    windows = repeats.Windows(40, 8, suffix_arrays._byte_spans, compare)
    found = repeats.repeated_windows(repeats.keyed(docs, "doc_id", "text"), windows)
    assert [r.doc_id for r in found.where("repeats is null").collect()] == [0]
    assert too_large.value == 0


@pytest.mark.parametrize("operator", [suffix_arrays.drop_repeated_strings, superkmers.drop_repeated_passages])
def test_odd_rows(spark, operator):
    """Null and repeated ids, repeated rows, an empty table, and columns named like the operator's own."""
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text, 1), (3, text, 1), (3, text, 1), (2, text + " tail", 1), (3, "short", 2)]
    frame = _frame(spark, rows, "doc_id long, text string, bucket int").withColumn("repeats", frame_lit())
    got = sorted((r.doc_id is None, r.doc_id or 0, len(r.kept)) for r in operator(frame).collect())
    assert got == [(False, 2, len(text) + 5), (False, 3, 0), (False, 3, 0), (False, 3, 5), (True, 0, 0)]
    assert operator(frame.where("false")).count() == 0


def test_texts_with_one_hash_are_no_copies(spark):
    """Two different texts, made up so that their first 64-bit hashes are equal."""
    texts = ["z8HXLzul" + "-" * 24 + "APMizlJt" + "+" * 24, "jhWpJZpB" + "-" * 24 + "pP6TI7Zk" + "+" * 24]
    docs = repeats.keyed(_frame(spark, list(enumerate(texts))), "doc_id", "text")
    assert docs.select("version").distinct().count() == 1
    assert docs.select("other_version").distinct().count() == 2
    found = suffix_arrays.drop_repeated_strings(_frame(spark, list(enumerate(texts))), size=40)
    assert {r.doc_id: bytes(r.kept).decode() for r in found.collect()} == dict(enumerate(texts))


def frame_lit():
    from pyspark.sql import functions as F

    return F.lit("x")


def test_suffix_array():
    rng = np.random.default_rng(5)
    for data in (b"", b"a", b"banana" * 9, bytes(50), bytes(rng.integers(97, 99, 400, dtype=np.uint8)), b"ab\x00ab\x00" * 20):
        order = suffix_arrays.suffix_array(np.frombuffer(data, np.uint8))
        assert list(order) == sorted(range(len(data)), key=lambda i: data[i:])
        lengths = suffix_arrays.common_prefixes(np.frombuffer(data, np.uint8), order)
        for slot in range(1, len(data)):
            a, b = data[order[slot - 1] :], data[order[slot] :]
            assert lengths[slot] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_shards_are_merged():
    rng = np.random.default_rng(6)
    passage = rng.integers(0, 4, 60, dtype=np.uint8)
    rows = [rng.integers(0, 3, rng.integers(5, 90), dtype=np.uint8) for _ in range(40)]
    rows = [np.append(x, passage[rng.integers(0, 30) :]) if i % 3 else x for i, x in enumerate(rows)]
    data, offsets = np.concatenate(rows), np.append(0, np.cumsum([len(x) for x in rows]))
    for size in (3, 8, 21):
        whole = suffix_arrays.repeated(data, offsets, size)
        assert whole.any() and (suffix_arrays.merged(data, offsets, size, shard=200) == whole).all()


def test_span_hashes_name_equal_bytes():
    data = np.frombuffer(b"the cat the cats the", np.uint8)
    starts, ends, _ = tx.words(data, np.array([0, len(data)]), tx.NOT_SPACE)
    codes = tx.span_hashes(data, starts, ends)
    assert codes[0] == codes[2] == codes[4] and len(set(codes.tolist())) == 3
