"""What the jobs return for whole tables, digests and counts included, against the direct versions."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from marketlens.llm import jobs
from tests.conftest import data_dir
from tests.llm import direct


def _columns(base, table, *names):
    return list(zip(*(pq.read_table(f"{base}/{table}.parquet")[x].to_pylist() for x in names), strict=True))


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


def _without_repeats(docs, units_of, size, joined):
    """Per document: all units, removed ones, runs of those, and a digest of the rest; windows count from the second place on."""
    seen, out = set(), {}
    for doc in sorted(docs):
        units = units_of(docs[doc])
        gone = bytearray(len(units))
        for i in range(len(units) - size + 1):
            window = units[i : i + size]
            if window in seen:
                gone[i : i + size] = b"\1" * size
            seen.add(window)
        runs = sum(x and not (i and gone[i - 1]) for i, x in enumerate(gone))
        out[doc] = len(units), sum(gone), runs, direct.sha(joined(x for x, g in zip(units, gone) if not g))
    return out


def _strings(docs):
    return _without_repeats(docs, lambda text: (text or "").encode(), 100, bytes)


def _passages(docs):
    found = _without_repeats(docs, lambda text: tuple(direct.spaced(text)), 20, " ".join)
    return {doc: (n, gone, kept) for doc, (n, gone, _, kept) in found.items()}


JOBS = {
    "repeated_strings": (["n_bytes", "n_removed", "n_spans", "kept_sha256"], _strings),
    "repeated_passages": (["n_words", "n_removed", "kept_sha256"], _passages),
    "repeated_lines": (["n_lines", "n_dropped", "kept_sha256"], direct.repeated_lines),
    "near_duplicate_groups": (["n_shingles", "component_id", "kept"], direct.near_duplicates),
    "secret_spans": (["n_assign", "n_access", "n_hex", "base_sha256"], lambda docs: {i: direct.secrets(x) for i, x in docs.items()}),
    "license_labels": (
        ["n_words", "n_base", "first_word", "last_word", "base_labels"], lambda docs: {i: direct.license_phrases(x) for i, x in docs.items()},
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_documents(spark, base, name):
    columns, version = JOBS[name]
    found = getattr(jobs, name)(spark, base).select("doc_id", *columns).collect()
    want = version(dict(_columns(base, "documents", "doc_id", "text")))
    assert len(found) == len(want)
    assert {r[0]: tuple(r)[1:] for r in found} == want


def test_benchmark_passages(spark, base):
    want = direct.benchmark_passages(dict(_columns(base, "documents", "doc_id", "text")), _columns(base, "benchmark", "item_id", "text"))
    found = jobs.benchmark_passages(spark, base).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == want and len(found) == len(want)


def test_similar_vectors(spark, base):
    found = [tuple(r) for r in jobs.similar_vectors(spark, base).collect()]
    assert set(found) == direct.nearest(dict(_columns(base, "embeddings", "vec_id", "embedding"))) and len(found) == len(set(found))


def test_source_mix(spark, base):
    docs = {i: (source, text) for i, source, text in _columns(base, "documents", "doc_id", "source", "text")}
    targets, taken = direct.source_targets(list(docs.values())), {}
    found = jobs.source_mix(spark, base).collect()
    assert sorted(r.doc_id for r in found) == sorted(docs)
    for r in found:
        source, text = docs[r.doc_id]
        assert r["size"] == len(direct.spaced(text)) and 0 <= r.taken <= 2 * r["size"]
        assert (r.source_size, r.target) == (targets[source][0], pytest.approx(targets[source][1]))
        taken.setdefault(source, []).append(r)
    for source, rows in taken.items():  # one draw more or less of the longest document
        assert abs(sum(r.taken for r in rows) - targets[source][1]) <= max(r["size"] for r in rows), source
