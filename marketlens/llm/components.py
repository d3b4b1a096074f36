"""Connected components of links too many for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the links of one task: every node is linked to the smallest that it reaches through them."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column("node").to_pylist(), batch.column("low").to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    for i in range(0, len(nodes), 10_000):
        part = nodes[i : i + 10_000]
        yield pa.record_batch([pa.array(part, pa.int64()), pa.array([root(x) for x in part], pa.int64())], ["node", "low"])


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to one row (node, component) for every linked node but the smallest of each component; the
    component is that smallest node.

    Each round joins the links that meet in a task and then lets every node skip to the node its own aim points at, so
    chains halve. A node keeps at most one link per task, so a node with very many links stays cheap. Rounds are
    checkpointed in the shared folder.
    """
    shared_dir(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("node != low")
    while True:
        stars = stars.repartition("node").mapInArrow(_contract, "node long, low long").checkpoint()
        up = stars.groupBy(F.col("node").alias("low")).agg(F.min("low").alias("lower"))
        n, nodes, open_ends = stars.join(up, "low", "left").agg(
            F.count("*"), F.count_distinct("node"), F.count("lower")
        ).first()
        if n == nodes and not open_ends:
            return stars.select("node", F.col("low").alias("component"))
        stars = stars.join(up, "low", "left").select("node", F.coalesce("lower", "low").alias("low"))
