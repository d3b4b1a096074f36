"""A quality classifier for documents: ordinal regression on graded ratings.

A document's score is the sum of the weights of its features: its words, hashed, and a few marks of its shape (length,
capitals, signs, repetition), hashed alike. Ordered thresholds cut the score into grades: the chance of a grade of at
least k is the logistic function of score minus threshold k. All grades share the weights, so few ratings of one grade
still profit from the others. Documents are chosen by the chance of a high grade.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import text as tx

BITS = 20
_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) pairs of all rows, without repeats and in that order; a row without words has none."""
    lower = tx.LOWER[data]
    starts, ends, firsts = tx.words(lower, offsets, tx.ALPHANUMERIC)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    words = (tx.span_hashes(lower, starts, ends) >> np.uint64(64 - BITS)).astype(np.int64)
    pairs = np.unique((rows << BITS) | words)
    distinct = np.bincount(pairs >> BITS, minlength=len(offsets) - 1)
    some = np.flatnonzero(np.diff(firsts))
    n_bytes, n_words = np.diff(offsets)[some], np.diff(firsts)[some]
    sums = lambda marks: np.diff(np.append(0, np.cumsum(marks))[offsets])[some]
    signs = sums(~(tx.ALPHANUMERIC | tx.SPACES)[data])
    shape = (
        np.log2(n_words),
        np.minimum(20 * sums(_UPPER[data]) / n_bytes, 8),
        np.minimum(8 * signs / n_words, 12),
        8 * distinct[some] / n_words / np.maximum(1, 8 / np.log2(n_words + 1) / 8),
        np.minimum(n_bytes / n_words, 24),
    )
    marks = [(some << BITS) | ((np.uint64(0x9E3779B97F4A7C15) * (x.astype(np.uint64) + np.uint64(64 * i + 1))) >> np.uint64(64 - BITS)).astype(np.int64) for i, x in enumerate(shape)]
    pairs = np.unique(np.concatenate([pairs, *marks]))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Weights by feature and ascending thresholds; grade k or more begins at ``thresholds[k - 1]``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        """For each of ``n`` rows, the chance of grade 1 or more, 2 or more, and so on."""
        score = np.bincount(rows, self.weights[columns], n)
        return _logistic(score[:, None] - self.thresholds)


def fit(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, top: int = 1, least: int = 10, steps: int = 300, shrink: float = 1e-3
) -> OrdinalModel:
    """Fit the model by gradient steps on the mean log-likelihood. Features of fewer than ``least`` documents get no weight.
    Grades go up to ``top`` or the highest one given."""
    n, top = len(grades), int(grades.max(initial=top))
    often = np.bincount(columns, minlength=1 << BITS) >= least
    keep = often[columns]
    used = np.flatnonzero(often)
    rows, columns = rows[keep].astype(np.int64), np.searchsorted(used, columns[keep])
    weights, speed = np.zeros(len(used)), np.full(len(used), 1e-8)
    share = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-4, 1 - 1e-4)
    thresholds = np.maximum.accumulate(np.log(1 / share - 1) + 1e-3 * np.arange(top))
    for _ in range(steps):
        score = np.bincount(rows, weights[columns], n)
        reach = np.hstack([np.ones((n, 1)), _logistic(score[:, None] - thresholds), np.zeros((n, 1))])
        upper, lower = reach[np.arange(n), grades], reach[np.arange(n), grades + 1]
        slope = 1 - upper - lower  # of the log-likelihood, by the score
        gradient = np.bincount(columns, slope[rows], len(used)) / n - shrink * weights
        speed += gradient**2
        weights += 0.3 * gradient / np.sqrt(speed)
        chance = np.maximum(upper - lower, 1e-9)
        steps_up = np.zeros(top + 2)
        np.add.at(steps_up, grades, -upper * (1 - upper) / chance)
        np.add.at(steps_up, grades + 1, lower * (1 - lower) / chance)
        thresholds = np.maximum.accumulate(thresholds + 0.5 * steps_up[1:-1] / n + 1e-9)
    full = np.zeros(1 << BITS, np.float32)
    full[used] = weights
    return OrdinalModel(full, thresholds)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in tx.pieces(batch.column("text")):
            rows, columns = features(data, offsets)
            n = len(offsets) - 1
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), pa.array(columns.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("grade").slice(row, n), lists], ["grade", "features"])


def train(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 20_000, top: int = 1) -> OrdinalModel:
    """Fit the model to ``ratings`` (doc_id, grade: 0, 1, ..., ``top``) of documents. A grade that no rating has is hardly ever
    expected, so the chance of the highest one keeps its meaning without an example.

    At most ``sample`` ratings are used, chosen by a hash of the id. Ratings without id or grade, and those of documents that
    are missing or have no words, are left out; of several ratings of one document the lowest counts.
    """
    some = ratings.select(F.col(id_col).alias("doc"), F.col("grade").cast("int").alias("grade")).dropna().where("grade >= 0")
    some = some.groupBy("doc").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("doc"), "doc").limit(sample)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(some), "doc").select("grade", "text").mapInArrow(_features, "grade int, features array<int>").toArrow().combine_chunks()
    if not len(rows):
        return OrdinalModel(np.zeros(1 << BITS, np.float32), np.zeros(top))
    lists = rows["features"].combine_chunks()
    counts = np.diff(lists.offsets.to_numpy())
    grades = rows["grade"].to_numpy().astype(np.int64)
    return fit(np.repeat(np.arange(len(grades), dtype=np.int32), counts), lists.flatten().to_numpy(), grades, top)


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            text = batch.column("_text")
            for row, data, offsets in tx.pieces(text):
                n = len(offsets) - 1
                chances = model.chances(*features(data, offsets), n)
                own = batch.slice(row, n)
                names = [x for x in own.schema.names if x != "_text"]
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(x) for x in names), pa.array(chances.sum(axis=1)), pa.array(chances[:, -1].copy())],
                    [*names, "expected_grade", "top_chance"],
                )

    return score


def grade_documents(
    docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per row of ``docs``: doc_id, the columns named in ``carry``, expected_grade and top_chance, the chance of the highest grade.

    A text that is null or has no words has no features and gets what the thresholds alone say. Ids are passed on as they
    are, null or repeated. Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col(id_col).alias("doc_id"), *carry, F.col(text_col).alias("_text"))
    given = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes[:-1])
    return docs.mapInArrow(_score(shared), f"{given}, expected_grade double, top_chance double")
