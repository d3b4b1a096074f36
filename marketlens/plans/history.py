"""Listings over time: how long a price held, and what orders did around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import day_of
from marketlens.operators.periods import join_last_before, periods
from marketlens.plans.snapshots import (
    DAILY_PRICE_CHANGES_SQL,
    DEDUP_ITEM_SNAPSHOTS_SQL,
    LAST_PRICE_PER_DAY_SQL,
    daily_price_changes,
    dedup_item_snapshots,
    last_price_per_day,
)

LISTING = ["item_id", "seller_id"]
STATE = ["published_at", "price", "category_id", "condition", "shipping"]


def listing_history(item: DataFrame) -> DataFrame:
    """Periods in which a listing's price and state stayed the same. To look up a moment, take the listing's row with
    valid_from <= moment < valid_to; the last period is open (null valid_to)."""
    found = periods(dedup_item_snapshots(item), LISTING, "datetime_ref", STATE)
    return found.withColumnRenamed("n", "snapshots")


LISTING_HISTORY_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, seller_id ORDER BY datetime_ref)
            - row_number() OVER (PARTITION BY item_id, seller_id, published_at, price, category_id, condition, shipping
                                 ORDER BY datetime_ref) AS island
  FROM (""" + DEDUP_ITEM_SNAPSHOTS_SQL + """) d),
p AS (
  SELECT item_id, seller_id, min(datetime_ref) AS valid_from, published_at, price, category_id, condition, shipping,
         count(*) AS snapshots
  FROM s GROUP BY item_id, seller_id, published_at, price, category_id, condition, shipping, island)
SELECT item_id, seller_id, valid_from,
       lead(valid_from) OVER (PARTITION BY item_id, seller_id ORDER BY valid_from) AS valid_to,
       published_at, price, category_id, condition, shipping, snapshots
FROM p
"""


def price_change_effect(item: DataFrame, transactions: DataFrame, window: int = 7) -> DataFrame:
    """Every price change with the listing's distinct orders in the ``window`` days up to the last close at the old price,
    and in the ``window`` days after the first close at the new one.

    Days are grouped into blocks of ``window`` days. A span of that length touches two blocks, so orders meet changes by
    listing and block, however many orders a listing has.
    """
    changes = daily_price_changes(item)
    number = lambda day: F.datediff(day, F.lit("1970-01-01").cast("date"))
    prev_day, day = number(F.col("prev_day")), number(F.col("day"))
    span = lambda after, first, last: F.struct(F.lit(after).alias("after"), first.alias("first"), last.alias("last"))
    spans = changes.select("*", F.inline(F.array(span(False, prev_day - window + 1, prev_day), span(True, day + 1, day + window))))
    block = lambda n: F.floor(n / window)
    spans = spans.withColumn("block", F.explode(F.sequence(block(F.col("first")), block(F.col("last")))))
    orders = transactions.select(*LISTING, number(day_of("created_at")).alias("on"), "order_id").distinct()
    orders = orders.withColumn("block", block(F.col("on")))
    s, o = spans.alias("s"), orders.alias("o")
    same = [F.col(f"s.{x}") == F.col(f"o.{x}") for x in [*LISTING, "block"]]
    within = F.col("on").between(F.col("first"), F.col("last"))
    met = s.join(o, [*same, within], "left").select(*(F.col(f"s.{x}") for x in changes.columns), "after", "order_id").distinct()
    counted = lambda after: F.count(F.when(F.col("after") == after, F.col("order_id")))
    return met.groupBy(*changes.columns).agg(counted(False).alias("orders_before"), counted(True).alias("orders_after"))


PRICE_CHANGE_EFFECT_SQL = """
WITH c AS (""" + DAILY_PRICE_CHANGES_SQL + """),
o AS (SELECT DISTINCT item_id, seller_id, order_id, CAST(created_at AS DATE) AS sold FROM transactions)
SELECT c.item_id, c.seller_id, day, prev_day, prev_price, price,
       count(DISTINCT order_id) FILTER (WHERE sold <= prev_day AND sold > prev_day - {window}) AS orders_before,
       count(DISTINCT order_id) FILTER (WHERE sold > day AND sold <= day + {window}) AS orders_after
FROM c LEFT JOIN o ON c.item_id = o.item_id AND c.seller_id = o.seller_id
GROUP BY ALL
"""


def sale_price_vs_last_snapshot(transactions: DataFrame, item: DataFrame) -> DataFrame:
    """Each distinct order next to the price last seen for the listing at or before the order, however long ago."""
    seen = dedup_item_snapshots(item).select(*LISTING, F.col("datetime_ref").alias("seen_at"), F.col("price").cast("double").alias("listed_price"))
    orders = transactions.distinct().select("order_id", "created_at", *LISTING, F.col("price").alias("sale_price"))
    found = join_last_before(orders, seen, LISTING, "created_at", "seen_at", ["listed_price"])
    return found.withColumn("gap", F.col("sale_price") - F.col("listed_price"))


SALE_PRICE_VS_LAST_SNAPSHOT_SQL = """
WITH s AS (""" + DEDUP_ITEM_SNAPSHOTS_SQL + """)
SELECT t.order_id, t.created_at, t.item_id, t.seller_id, t.price AS sale_price, s.datetime_ref AS seen_at,
       CAST(s.price AS DOUBLE) AS listed_price, t.price - CAST(s.price AS DOUBLE) AS gap
FROM (SELECT DISTINCT * FROM transactions) t ASOF LEFT JOIN s
  ON t.item_id = s.item_id AND t.seller_id = s.seller_id AND t.created_at >= s.datetime_ref
"""


def discount_check(item: DataFrame, window: int = 30) -> DataFrame:
    """Every price cut with the lowest price that held on any of the ``window`` days before it. A cut is genuine only if the
    new price is below that one; otherwise the price had been raised first.

    A close holds until the day before the next one. So the price that ended on a close day counts for the cuts of that day
    and of the ``window - 1`` days after it, which is a range of days over a listing's closes.
    """
    closes = last_price_per_day(item).select(*LISTING, day_of("datetime_ref").alias("day"), "price")
    by_day = Window.partitionBy(*LISTING).orderBy("day")
    ended = closes.withColumn("prev_price", F.lag("price").over(by_day))
    ended = ended.withColumn("_n", F.datediff("day", F.lit("1970-01-01").cast("date")))
    recent = Window.partitionBy(*LISTING).orderBy("_n").rangeBetween(1 - window, 0)
    cuts = ended.withColumn("lowest_before", F.min("prev_price").over(recent)).where("price < prev_price")
    return cuts.select(*LISTING, "day", "prev_price", "price", "lowest_before", (F.col("price") < F.col("lowest_before")).alias("genuine"))


DISCOUNT_CHECK_SQL = """
WITH c AS (""" + DAILY_PRICE_CHANGES_SQL + """),
h AS (
  SELECT item_id, seller_id, price, CAST(datetime_ref AS DATE) AS since,
         lead(CAST(datetime_ref AS DATE)) OVER (PARTITION BY item_id, seller_id ORDER BY datetime_ref) AS until
  FROM (""" + LAST_PRICE_PER_DAY_SQL + """) l)
SELECT *, price < lowest_before AS genuine FROM (
  SELECT c.item_id, c.seller_id, c.day, c.prev_price, c.price, min(h.price) AS lowest_before
  FROM c JOIN h ON c.item_id = h.item_id AND c.seller_id = h.seller_id AND h.since < c.day AND h.until > c.day - {window}
  WHERE c.price < c.prev_price GROUP BY c.item_id, c.seller_id, c.day, c.prev_price, c.price) f
"""
