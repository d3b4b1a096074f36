"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected as often as the source's target divided by its size. The documents stand in a
row, their expected copies are summed up from a random offset, and a document is taken once for every whole number
that the sum passes. The row is sorted by size, so sizes even out as well as counts.

No source has to fit into one task: documents fall into groups by size and id, the groups' sums give every group
its place in the row, and only the documents of one group are summed up together.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups of equal size class that a source is split into.
SPLITS = 32
UNIT = 10**12
#: Offsets that every source draws.
OFFSETS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``.

    Sources by code point, null last, have the ``weights`` in turn and share ``total`` times all sizes. None gets over
    ``most`` times its own size; what it cannot take goes to the others by weight. One row per source is sorted in one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    rows = sizes.select("*", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1).alias("weight"), (F.lit(most) * F.col("source_size")).alias("cap"))
    # In the order of cap per weight, sources are full up to some point; the rest shares what is left by weight.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(total) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rate = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("rate", rate).withColumn("full", F.col("cap") <= F.col("rate") * F.col("weight"))
    rate = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), F.col("rate")))).over(everything)["rate"]
    return rows.select("source", "source_size", F.least("cap", F.coalesce(rate * F.col("weight"), "cap")).alias("target"))


def _times(offset: Column | str) -> Column:
    """How many whole numbers a document's expected copies pass, the row having begun at ``offset``."""
    return F.expr(f"(reach + {offset}) div {UNIT}L - (reach - expected + {offset}) div {UNIT}L").cast("int")


def copies(docs: DataFrame, expected: Column, seed: int) -> DataFrame:
    """``docs`` (source, size, key and other columns) with ``copies``: how often each is taken.

    A few very long documents can move a small source far off its target, so each source draws several offsets and
    keeps the one that comes nearest.
    """
    docs = docs.withColumn("expected", expected).withColumn("class", F.floor(F.log2(F.col("size") + 1) * 64).cast("int"))
    docs = docs.withColumn("split", F.pmod(F.xxhash64("key"), F.lit(SPLITS)).cast("int"))
    group = ["source", "class", "split"]
    sums = docs.groupBy(*group).agg(F.sum("expected").alias("group_sum"))
    before = Window.partitionBy("source").orderBy("class", "split").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*(F.col(x).alias(f"of_{x}") for x in group), F.coalesce(F.sum("group_sum").over(before), F.lit(0)).alias("base"))
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("class") == F.col("of_class")) & (F.col("split") == F.col("of_split"))
    own = Window.partitionBy(*group).orderBy("size", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Expected copies are whole numbers of one unit, so sums are exact and do not depend on their order.
    docs = docs.join(starts, same).withColumn("reach", F.col("base") + F.sum("expected").over(own)).drop(*starts.columns)
    draw = random.Random(seed)
    offsets = [draw.randrange(UNIT) for _ in range(OFFSETS)]
    wanted = F.sum(F.col("expected").cast("double") * F.col("size")) / UNIT
    misses = (F.struct(F.abs(F.sum(_times(x) * F.col("size")) - wanted).alias("miss"), F.lit(x).alias("offset")) for x in offsets)
    best = docs.groupBy("source").agg(F.least(*misses)["offset"].alias("offset")).withColumnRenamed("source", "name")
    docs = docs.join(best, F.col("source").eqNullSafe(F.col("name")))
    return docs.withColumn("copies", _times("offset")).drop("name", "offset", "expected", "class", "split", "reach")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total: float = 1.5,
    most: float = 2.0,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Decide how often every document goes into a mix in which sources have the given weights.

    A size is the number of words (runs of anything but white space; none for a null text). Returns one row per row of
    ``docs``: doc_id, source, size, source_size, target (of its source, see ``source_targets``) and copies. Equal seeds give
    equal mixes. A null source is a source of its own; rows that agree in id and
    size are interchangeable. No row gets more than ``most`` copies, rounded up. Other columns of ``docs`` are ignored.
    """
    size = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, total, most).withColumnRenamed("source", "name")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("key", F.col("doc_id"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return copies(rows, F.round(share * UNIT).cast("decimal(30,0)"), seed).drop("key")
