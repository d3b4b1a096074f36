"""Listing price snapshots (``item``): daily closing prices, de-duplication and price statistics.

A snapshot records the price and state of a listing as seen at ``datetime_ref``. Popular listings are seen many
times a day, so every "one row per key" step is a grouped ``max`` over a struct (see
``marketlens.operators.dedup``), which aggregates partially before the shuffle instead of sorting every snapshot of
a hot listing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import day_of
from marketlens.functions.keys import category_key
from marketlens.operators.dedup import distinct_rows, latest_per_key
from marketlens.operators.joins import join_small
from marketlens.operators.stats import approx_quantiles, distinct_estimate
from marketlens.plans.sales import CATEGORY_KEY_SQL

ITEM_COLUMNS = ["datetime_ref", "item_id", "seller_id", "published_at", "price", "category_id", "condition", "shipping"]

# Tie-breaks among snapshots with the same key: highest price, latest publication, then the greatest texts.
SNAPSHOT_PREFERENCE = ["price", "published_at", "category_id", "condition", "shipping"]


def last_price_per_day(item: DataFrame) -> DataFrame:
    """The last snapshot of each calendar day per listing and seller: the daily close.

    Days run over the stored wall time. Rows tied on the latest ``datetime_ref`` resolve by the snapshot
    preference (nulls lowest). Days without snapshots give no row; the result is a fixed point.
    """
    with_day = item.withColumn("_day", day_of("datetime_ref"))
    closes = latest_per_key(with_day, ["_day", "item_id", "seller_id"], ["datetime_ref", *SNAPSHOT_PREFERENCE])
    return closes.select(*ITEM_COLUMNS)


LAST_PRICE_PER_DAY_SQL = """
SELECT datetime_ref, item_id, seller_id, published_at, price, category_id, condition, shipping
FROM (
  SELECT *, row_number() OVER (PARTITION BY CAST(datetime_ref AS DATE), item_id, seller_id ORDER BY
      datetime_ref DESC, price DESC NULLS LAST, published_at DESC NULLS LAST, category_id DESC NULLS LAST,
      condition DESC NULLS LAST, shipping DESC NULLS LAST) AS rn
  FROM item
) r WHERE rn = 1
"""


def dedup_item_snapshots(item: DataFrame) -> DataFrame:
    """One snapshot per declared key (datetime_ref, item_id, seller_id): repeats collapse and corrected
    re-deliveries resolve to the highest price, then the latest publication, then the greatest texts."""
    return latest_per_key(item, ["datetime_ref", "item_id", "seller_id"], SNAPSHOT_PREFERENCE)


DEDUP_ITEM_SNAPSHOTS_SQL = """
SELECT datetime_ref, item_id, seller_id, published_at, price, category_id, condition, shipping
FROM (
  SELECT *, row_number() OVER (PARTITION BY datetime_ref, item_id, seller_id ORDER BY
      price DESC NULLS LAST, published_at DESC NULLS LAST, category_id DESC NULLS LAST,
      condition DESC NULLS LAST, shipping DESC NULLS LAST) AS rn
  FROM item
) r WHERE rn = 1
"""


def daily_price_changes(item: DataFrame) -> DataFrame:
    """Close days whose price differs from the listing's previous close (the nearest earlier close day).

    The window runs per listing and seller over daily closes, so a partition holds at most one row per day.
    """
    closes = last_price_per_day(item).select("item_id", "seller_id", day_of("datetime_ref").alias("day"), "price")
    w = Window.partitionBy("item_id", "seller_id").orderBy("day")
    paired = closes.select(
        "item_id",
        "seller_id",
        "day",
        F.lag("day").over(w).alias("prev_day"),
        F.lag("price").over(w).alias("prev_price"),
        "price",
    )
    return paired.where(
        F.col("prev_price").isNotNull() & F.col("price").isNotNull() & (F.col("prev_price") != F.col("price"))
    )


DAILY_PRICE_CHANGES_SQL = """
WITH closes AS (""" + LAST_PRICE_PER_DAY_SQL + """),
p AS (
  SELECT item_id, seller_id, CAST(datetime_ref AS DATE) AS day,
         lag(CAST(datetime_ref AS DATE)) OVER w AS prev_day, lag(price) OVER w AS prev_price, price
  FROM closes
  WINDOW w AS (PARTITION BY item_id, seller_id ORDER BY CAST(datetime_ref AS DATE))
)
SELECT item_id, seller_id, day, prev_day, prev_price, price FROM p
WHERE prev_price IS NOT NULL AND price IS NOT NULL AND prev_price <> price
"""


def sale_price_vs_daily_close(transactions: DataFrame, item: DataFrame) -> DataFrame:
    """Each distinct order next to the listing's closing snapshot on the day of the sale (orders without a close
    that day are left out)."""
    closes = last_price_per_day(item).select(
        "item_id",
        "seller_id",
        day_of("datetime_ref").alias("_day"),
        F.col("price").cast("double").alias("close_price"),
    )
    orders = distinct_rows(transactions).select(
        "order_id", "created_at", "item_id", "seller_id", F.col("price").alias("sale_price"),
        day_of("created_at").alias("_day"),
    )
    joined = orders.join(closes, ["item_id", "seller_id", "_day"], "inner")
    return joined.select(
        "order_id",
        "created_at",
        "item_id",
        "seller_id",
        "sale_price",
        "close_price",
        (F.col("sale_price") - F.col("close_price")).alias("gap"),
    )


SALE_PRICE_VS_DAILY_CLOSE_SQL = """
WITH closes AS (""" + LAST_PRICE_PER_DAY_SQL + """)
SELECT t.order_id, t.created_at, t.item_id, t.seller_id, t.price AS sale_price,
       CAST(c.price AS DOUBLE) AS close_price, t.price - CAST(c.price AS DOUBLE) AS gap
FROM (SELECT DISTINCT * FROM transactions) t
JOIN closes c ON t.item_id = c.item_id AND t.seller_id = c.seller_id
             AND CAST(t.created_at AS DATE) = CAST(c.datetime_ref AS DATE)
"""


def _matched_snapshots(rows: DataFrame, category: DataFrame, with_names: bool = False) -> DataFrame:
    cols = ["category_id", "category_name"] if with_names else ["category_id"]
    cats = category.select(*cols).dropDuplicates(["category_id"]).withColumnRenamed("category_id", "matched_id")
    keyed = rows.withColumn("matched_id", category_key("category_id"))
    return join_small(keyed, cats, "matched_id", "inner")


def category_snapshot_price_stats(item: DataFrame, category: DataFrame) -> DataFrame:
    """Per matched category: distinct listings, snapshot count, and price range and mean over de-duplicated
    snapshots."""
    rows = _matched_snapshots(dedup_item_snapshots(item), category, with_names=True)
    stats = rows.groupBy("matched_id", "category_name").agg(
        F.count_distinct("item_id").alias("listings"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        # Exact decimal sum, one division: the mean does not depend on how rows are partitioned.
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
    )
    return stats.select(
        F.col("matched_id").alias("category_id"),
        "category_name",
        F.col("listings").cast("bigint").alias("listings"),
        F.col("snapshots").cast("bigint").alias("snapshots"),
        "min_price",
        "max_price",
        "avg_price",
    )


CATEGORY_SNAPSHOT_PRICE_STATS_SQL = """
WITH d AS (""" + DEDUP_ITEM_SNAPSHOTS_SQL + """),
m AS (SELECT *, """ + CATEGORY_KEY_SQL.format(col="category_id") + """ AS matched_id FROM d)
SELECT c.category_id, c.category_name, CAST(count(DISTINCT m.item_id) AS BIGINT) AS listings,
       CAST(count(*) AS BIGINT) AS snapshots, min(m.price) AS min_price, max(m.price) AS max_price,
       CAST(sum(m.price) AS DOUBLE) / count(m.price) AS avg_price
FROM m JOIN category c ON m.matched_id = c.category_id
GROUP BY c.category_id, c.category_name
"""

PRICE_QUANTILES = [0.5, 0.9, 0.99]


def approx_price_quantiles(item: DataFrame, category: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile snapshot price per matched category, with the exact count.

    Each percentile is an actual price whose rank is within ``n / accuracy`` of the exact rank.
    """
    rows = _matched_snapshots(dedup_item_snapshots(item), category).where(F.col("price").isNotNull())
    q = approx_quantiles(rows, "price", PRICE_QUANTILES, ["matched_id"], accuracy)
    return q.select(
        F.col("matched_id").alias("category_id"),
        F.col("n").cast("bigint").alias("n"),
        *[F.col("quantiles")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_distinct_listings(item: DataFrame, category: DataFrame, lg_k: int = 13) -> DataFrame:
    """Estimated distinct listings per matched category, from mergeable sketches (repeated snapshots cannot
    change a distinct count, so raw rows are used)."""
    rows = _matched_snapshots(item, category)
    return rows.groupBy("matched_id").agg(
        distinct_estimate("item_id", lg_k).cast("bigint").alias("listings_est")
    ).withColumnRenamed("matched_id", "category_id")


def category_price_index(item: DataFrame, category: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per matched category and day: the number of listing closes, their approximate median closing price, and
    the change against the category's previous day with closes.

    The median is an actual closing price whose rank is within ``n / accuracy`` of the exact middle rank, from a
    mergeable quantile summary, so a category holding a large share of all listings is aggregated partially in
    every task. The day-over-day window holds one row per day of one category.
    """
    closes = last_price_per_day(item).where(F.col("price").isNotNull()).withColumn("day", day_of("datetime_ref"))
    matched = _matched_snapshots(closes, category)
    daily = matched.groupBy("matched_id", "day").agg(
        F.count(F.lit(1)).alias("closes"),
        F.percentile_approx(F.col("price"), 0.5, accuracy).alias("median_close"),
    )
    w = Window.partitionBy("matched_id").orderBy("day")
    return daily.select(
        F.col("matched_id").alias("category_id"),
        "day",
        F.col("closes").cast("bigint").alias("closes"),
        F.col("median_close").cast("decimal(10,2)").alias("median_close"),
        F.lag("day").over(w).alias("prev_day"),
        (F.col("median_close") - F.lag("median_close").over(w)).cast("decimal(11,2)").alias("change"),
    )


def stale_listings(item: DataFrame, days: int = 30) -> DataFrame:
    """Listings (per seller) last seen more than ``days`` days before the newest snapshot in the table, while the
    same seller still has listings seen within that window: candidates for delisting or a missed collection.

    ``days_since`` counts calendar days from the listing's last snapshot to the newest one; ``active_listings`` is
    the seller's number of listings seen within the window. Listings are reduced to one row each (a partial
    aggregate) before the per-seller counts are joined back, so a seller with many listings costs one row per
    listing, not per snapshot.
    """
    last_seen = item.groupBy("item_id", "seller_id").agg(F.max("datetime_ref").alias("last_seen"))
    newest = item.agg(F.max("datetime_ref")).first()[0]
    if newest is None:
        return last_seen.select(
            "item_id", "seller_id", "last_seen", F.lit(None).cast("int").alias("days_since"),
            F.lit(None).cast("bigint").alias("active_listings"),
        ).limit(0)
    newest_day = F.lit(newest.date().isoformat()).cast("date")  # as text: a time would pass through the local zone
    cutoff = F.date_sub(newest_day, days)
    days_since = F.datediff(newest_day, F.to_date("last_seen"))
    fresh = F.to_date("last_seen") >= cutoff
    active = last_seen.groupBy("seller_id").agg(F.count_if(fresh).alias("active_listings"))
    stale = last_seen.where(~fresh).join(active.where(F.col("active_listings") > 0), "seller_id", "inner")
    return stale.select(
        "item_id", "seller_id", "last_seen", days_since.alias("days_since"),
        F.col("active_listings").cast("bigint").alias("active_listings"),
    )


STALE_LISTINGS_SQL = """
WITH l AS (SELECT item_id, seller_id, max(datetime_ref) AS last_seen FROM item GROUP BY 1, 2),
n AS (SELECT CAST(max(datetime_ref) AS DATE) AS newest FROM item),
a AS (
  SELECT seller_id, count(*) FILTER (WHERE CAST(last_seen AS DATE) >= newest - INTERVAL {days} DAY) AS active_listings
  FROM l, n GROUP BY seller_id
)
SELECT l.item_id, l.seller_id, l.last_seen, CAST(datediff('day', CAST(l.last_seen AS DATE), n.newest) AS INTEGER)
       AS days_since, CAST(a.active_listings AS BIGINT) AS active_listings
FROM l, n, a
WHERE l.seller_id = a.seller_id AND CAST(l.last_seen AS DATE) < n.newest - INTERVAL {days} DAY
  AND a.active_listings > 0
"""
