"""Row de-duplication and "one winning row per key" selection.

``latest_per_key`` is a grouped ``max`` over a struct whose fields are the preference order followed by the rest of
the row. Struct comparison is field by field with nulls lowest and text in code point order (UTF-8 byte order), so
the maximum is exactly the preferred row. Unlike a ranking window it aggregates partially on the map side: a key
that holds a third of all rows is reduced inside each input task before the shuffle, and exact repeats collapse for
free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse exact repeated rows (all columns equal, nulls equal)."""
    return df.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``prefer`` values, compared in order, nulls lowest.

    The remaining columns break any further tie, so the choice never depends on input order. Columns keep their
    original order.
    """
    keys = list(keys)
    prefer = [c for c in prefer if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    order = prefer + rest
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` across the cluster when it arrives in fewer partitions than there are
    cores, so that CPU-heavy work after it (parsing JSON payloads) runs in parallel.

    A table written as a few large files can be a single split. Partitioning on the key that the following
    grouping or window uses means the exchange takes the place of the one that step needs anyway. Tables that
    already arrive in enough splits are left alone.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys) if keys else df.repartition(parallelism)
