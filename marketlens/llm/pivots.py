"""Exact top-k search by inner product, with a pivot table.

Every vector keeps its distances to a few pivots. By the triangle inequality the largest difference between a query's
and a candidate's entries is a lower bound of their distance, and so gives an upper bound of their inner product.
Candidates are evaluated in the order of that bound until no other can enter the best k.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shared_dir

#: Vectors chosen as pivots; rows looked at first, which give every query a score to beat; queries sent out at a time.
PIVOTS, FIRST_ROWS, QUERIES = 12, 2_000, 20_000


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers as a matrix; shorter rows end in zeros."""
    counts = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    rows = np.repeat(np.arange(len(column)), counts)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)] = column.flatten().to_numpy()
    return out


class _Queries:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, floor: np.ndarray):
        self.ids, self.vectors, self.pivots, self.floor = ids, vectors, pivots, floor
        self.squares, self.table = (vectors**2).sum(axis=1), distances(vectors, pivots)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def search(queries: _Queries, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(query id, candidate id, score) of the best k candidates of every query that reach its score to beat."""
    table, squares = distances(vectors, queries.pivots), (vectors**2).sum(axis=1)
    far = (queries.pivots**2).sum(axis=1).max(initial=0)
    for first in range(0, len(queries.ids), 256):
        own = slice(first, first + 256)
        apart, step = np.zeros((2, len(queries.ids[own]), len(ids)))
        for a, b in zip(queries.table[own].T, table.T, strict=True):
            np.maximum(apart, np.abs(np.subtract(a[:, None], b, out=step), out=step), out=apart)
        sums = queries.squares[own, None] + squares
        bound = (sums - apart**2) / 2 + 1e-9 * (sums + far) + 0.5  # room for rounding; scores are whole numbers
        itself = queries.ids[own, None] == ids
        bound[itself] = -np.inf
        floor = queries.floor[own].copy()
        # Queries go together: a candidate's place is that of its highest bound for any of them.
        highest = bound.max(axis=0)
        order = np.flatnonzero((bound >= floor[:, None]).any(axis=0))
        order = order[np.argsort(-highest[order])]
        scores, done, wave = np.full((len(floor), len(order)), -np.inf), 0, 512
        while done < len(order) and highest[order[done]] >= floor.min():
            some = order[done : done + wave]
            scores[:, done : done + wave] = np.where(itself[:, some], -np.inf, queries.vectors[own] @ vectors[some].T)
            done, wave = done + len(some), 4 * wave
            if done > k:
                floor = np.maximum(floor, np.partition(scores[:, :done], -k, axis=1)[:, -k])
        query, place = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
        found = scores[query, place]
        by = np.lexsort((ids[order[place]], -found, query))  # ties to the smaller id
        query, place, found = query[by], place[by], found[by]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        yield queries.ids[own][query[keep]], ids[order[place[keep]]], found[keep]


def top_k(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "vector", k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` holds for.

    ``vector_col`` holds arrays of whole numbers as doubles, exact below 2**53; shorter vectors count as ending in zeros.
    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id; fewer than ``k`` where there are fewer other
    rows. Rows with a null id or vector, or a null or non-finite component, take no part. Repeated rows count once, and
    rows with the query's own id are not its neighbours. Other columns are ignored. The vectors are written to the shared
    folder once and stay there until it is cleared.
    """
    spark = vectors.sparkSession
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("query"))
        .where("id is not null and v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
        .distinct()
    )
    # Saved once: counts, the sample and every block of queries read the distinct vectors again.
    path = f"{shared_dir(spark)}/vectors-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    n, width = rows.where("query").select(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 0, rows.agg(F.max(F.size("v"))).first()[0] or 0, 1)
    sample = rows.orderBy(F.xxhash64("id"), "id", "v").limit(FIRST_ROWS).select("id", "v").toArrow().combine_chunks()
    known, some = (sample["id"].to_numpy(), _matrix(sample["v"].combine_chunks(), width)) if len(sample) else (np.zeros(0, np.int64), np.zeros((0, width)))
    blocks = max(1, math.ceil(n / QUERIES))
    found = None
    for i in range(blocks):
        block = rows.where("query").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).select("id", "v").toArrow()
        ids, own = block["id"].to_numpy(), _matrix(block["v"].combine_chunks(), width) if len(block) else np.zeros((0, width))
        floor = np.full(len(ids), -np.inf)
        if len(known) > k:
            for first in range(0, len(ids), 1_000):  # the k-th best of the first rows is a score to beat
                part = slice(first, first + 1_000)
                scores = np.where(ids[part, None] == known, -np.inf, own[part] @ some.T)
                floor[part] = np.partition(scores, -k, axis=1)[:, -k]
        shared = spark.sparkContext.broadcast(_Queries(ids, own, some[:PIVOTS], floor))

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, len(batch), 4_000):
                    part = batch.slice(first, 4_000)
                    hits = list(search(shared.value, part.column("id").to_numpy(), _matrix(part.column("v"), width), k))
                    if hits:
                        query, vec, score = (np.concatenate(x) for x in zip(*hits, strict=True))
                        yield pa.record_batch([pa.array(query), pa.array(vec), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

        part = rows.select("id", "v").mapInArrow(find, "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
