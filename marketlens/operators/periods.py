"""Ordered rows in time: stretches of one state, and the last state known at a moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import day_of


def _merge_equal(rows: DataFrame, keys: Sequence[str], state: Sequence[str]) -> DataFrame:
    """Rows (``keys``, valid_from, ``state``, n) with neighbours of one state made one, and the next row's valid_from."""
    w = Window.partitionBy(*keys).orderBy("valid_from")
    now = F.struct(*state)
    marked = rows.select(
        "*",
        now.eqNullSafe(F.lag(now).over(w)).alias("_same"),
        (F.sum("n").over(w) - F.col("n")).alias("_before"),
        F.sum("n").over(Window.partitionBy(*keys)).alias("_all"),
    )
    firsts = marked.where("not _same").withColumn("valid_to", F.lead("valid_from").over(w))
    return firsts.withColumn("n", F.coalesce(F.lead("_before").over(w), "_all") - F.col("_before")).drop("_same", "_before", "_all")


def periods(rows: DataFrame, keys: Sequence[str], time_col: str, state: Sequence[str]) -> DataFrame:
    """Periods in which ``state`` stayed the same: ``keys``, valid_from, valid_to (the next period's start; null for the
    last), ``state``, and n, the rows of the period.

    For each combination of ``keys``, rows follow each other by ``time_col``, which must not repeat. Nulls equal each other.
    Rows are first merged day by day, so the rows of a very busy key spread over tasks by day, and only its changes meet.
    """
    rows = rows.select(*keys, F.col(time_col).alias("valid_from"), *state, F.lit(1).cast("long").alias("n"))
    daily = _merge_equal(rows.withColumn("_day", day_of("valid_from")), [*keys, "_day"], state).drop("_day", "valid_to")
    return _merge_equal(daily, keys, state).select(*keys, "valid_from", "valid_to", *state, "n")


def join_last_before(
    events: DataFrame, states: DataFrame, keys: Sequence[str], event_time: str, state_time: str, state: Sequence[str]
) -> DataFrame:
    """An as-of join: every row of ``events`` with the latest row of ``states`` that has the same ``keys`` and is not later.

    Adds the columns ``state_time`` and ``state``, null where there is no such row. Times of one key must not repeat in
    ``states``. Null keys equal each other; events without a time match nothing. Both tables are split by key and day, and
    every day starts with the last state of the days before, so a very busy key spreads over as many tasks as it has days.
    """
    seen = F.struct(F.col(state_time).alias("_at"), *state)
    own = events.select(*keys, F.col(event_time).alias("_time"), F.struct(*events.columns).alias("_event"), F.lit(None).alias("_seen"))
    known = states.where(F.col(state_time).isNotNull()).select(
        *keys, F.col(state_time).alias("_time"), F.lit(None).alias("_event"), seen.alias("_seen")
    )
    rows = known.unionByName(own).withColumn("_day", day_of("_time"))
    # One row for each key and day: what the day starts with.
    days = rows.groupBy(*keys, "_day").agg(F.max("_seen").alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.withColumn("_seen", F.last("_last", ignorenulls=True).over(earlier)).where("_seen is not null and _day is not null")
    starts = starts.select(*keys, F.col("_seen._at").alias("_time"), F.lit(None).alias("_event"), "_seen", "_day")
    # At equal times the state comes first.
    so_far = Window.partitionBy(*keys, "_day").orderBy("_time", F.col("_event").isNotNull())
    found = rows.unionByName(starts).withColumn("_seen", F.last("_seen", ignorenulls=True).over(so_far))
    return found.where("_event is not null").select("_event.*", F.col("_seen._at").alias(state_time), *(f"_seen.{x}" for x in state))
