"""Demand reports: how offers turn into orders, who buys and comes back, and what buyers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import json as J
from marketlens.functions.dates import day_of, year_month
from marketlens.operators.cooccurrence import most_common_partners
from marketlens.operators.dedup import spread
from marketlens.operators.stats import score_by_rank
from marketlens.plans.listings import counted_pages, page_results
from marketlens.plans.sales import DEDUP_TRANSACTIONS_SQL, dedup_transactions
from marketlens.session import shared_dir


def listing_sell_through(item: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per listing, seller and month: distinct orders, days on which the listing was seen on offer, and their ratio
    (null without such days). Rows without a time belong to no month and are left out."""
    unit = ["item_id", "seller_id", "year_month"]
    days = item.where(F.col("datetime_ref").isNotNull()).select(
        "item_id", "seller_id", year_month("datetime_ref").alias("year_month"), day_of("datetime_ref").alias("day")
    )
    sold = transactions.where(F.col("created_at").isNotNull()).select(
        "item_id", "seller_id", year_month("created_at").alias("year_month"), "order_id"
    )
    seen = days.distinct().groupBy(*unit).agg(F.lit(0).alias("orders"), F.count("day").alias("days_seen"))
    ordered = sold.distinct().groupBy(*unit).agg(F.count("order_id").alias("orders"), F.lit(0).alias("days_seen"))
    # Added up instead of joined, so listings or sellers without an id still meet.
    both = seen.unionByName(ordered).groupBy(*unit).agg(
        F.sum("orders").alias("orders"), F.sum("days_seen").alias("days_seen")
    )
    return both.withColumn("orders_per_day", F.when(F.col("days_seen") > 0, F.col("orders") / F.col("days_seen")))


LISTING_SELL_THROUGH_SQL = """
WITH seen AS (
  SELECT item_id, seller_id, strftime(datetime_ref, '%Y-%m') AS year_month,
         count(DISTINCT CAST(datetime_ref AS DATE)) AS days_seen
  FROM item WHERE datetime_ref IS NOT NULL GROUP BY ALL),
sold AS (
  SELECT item_id, seller_id, strftime(created_at, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders
  FROM transactions WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT coalesce(a.item_id, b.item_id) AS item_id, coalesce(a.seller_id, b.seller_id) AS seller_id,
       coalesce(a.year_month, b.year_month) AS year_month, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(days_seen, 0) AS BIGINT) AS days_seen, coalesce(orders, 0) / days_seen AS orders_per_day
FROM seen a FULL JOIN sold b ON a.item_id IS NOT DISTINCT FROM b.item_id
  AND a.seller_id IS NOT DISTINCT FROM b.seller_id AND a.year_month = b.year_month
"""


def buyer_cohorts(transactions: DataFrame) -> DataFrame:
    """Retention by the month of a buyer's first order: how many of a cohort's buyers ordered again so many months
    later. Rows without a buyer or a time are left out."""
    months = (
        transactions.where(F.col("buyer_id").isNotNull() & F.col("created_at").isNotNull())
        .select("buyer_id", F.trunc("created_at", "month").alias("month"))
        .distinct()
    )
    # A window holds one row for each month of one buyer.
    first = F.min("month").over(Window.partitionBy("buyer_id"))
    active = months.withColumn("first", first).groupBy("first", "month").agg(F.count(F.lit(1)).alias("buyers"))
    size = F.max(F.when(F.col("first") == F.col("month"), F.col("buyers"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_size", size).select(
        year_month("first").alias("cohort"),
        F.months_between("month", "first").cast("int").alias("months_since"),
        "buyers",
        "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"),
    )


BUYER_COHORTS_SQL = """
WITH months AS (
  SELECT DISTINCT buyer_id, date_trunc('month', created_at) AS month
  FROM transactions WHERE buyer_id IS NOT NULL AND created_at IS NOT NULL),
firsts AS (SELECT buyer_id, min(month) AS first FROM months GROUP BY buyer_id),
sizes AS (SELECT first, count(*) AS cohort_size FROM firsts GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_since,
       count(*) AS buyers, cohort_size, count(*) / cohort_size AS retention
FROM months JOIN firsts USING (buyer_id) JOIN sizes USING (first) GROUP BY first, month, cohort_size
"""


def search_rank_vs_sales(search_pages: DataFrame, transactions: DataFrame, days: int = 30) -> DataFrame:
    """Per search term and band of ranks (1-10, 11-50, 51+): the listings found there and their distinct orders within
    ``days`` after the page was collected. A listing counts once a term, at its best rank."""
    J.allow_duplicate_keys(search_pages.sparkSession)
    pages = page_results(counted_pages(spread(search_pages, "term", "page_offset")))
    found = pages.select("term", "page_offset", "fetched_at", F.posexplode("results").alias("pos", "r")).select(
        "term", "fetched_at", (F.col("page_offset") + F.col("pos") + 1).alias("rank"),
        J.text_field(F.col("r"), "id").alias("item_id"),
    )
    best = F.max(F.struct((-F.col("rank")).alias("_order"), "fetched_at")).alias("best")
    ranked = found.where(F.col("item_id").isNotNull()).groupBy("term", "item_id").agg(best)
    rank = -F.col("best._order")
    band = F.when(rank <= 10, "1-10").when(rank <= 50, "11-50").otherwise("51+")
    listed = ranked.select("term", "item_id", band.alias("band"), F.col("best.fetched_at").alias("collected"))
    since = F.col("created_at") - F.col("collected")
    orders = listed.join(transactions.select("item_id", "order_id", "created_at"), "item_id").where(
        (since > F.expr("INTERVAL '0' DAY")) & (since <= F.make_dt_interval(F.lit(days)))
    )
    unit = ["term", "band"]
    sold = orders.select(*unit, "order_id").distinct().groupBy(*unit).agg(F.count("order_id").alias("orders"))
    sizes = listed.groupBy(*unit).agg(F.count(F.lit(1)).alias("listings"))
    return sizes.join(sold, unit, "left").select(*unit, "listings", F.coalesce("orders", F.lit(0)).alias("orders"))


def also_bought(transactions: DataFrame, k: int = 10) -> DataFrame:
    """For every listing, the ``k`` other listings with the most buyers in common; ties go to the smaller item_id."""
    found = most_common_partners(transactions, "item_id", "buyer_id", k)
    return found.select(
        F.col("item").alias("item_id"), "rank", F.col("other").alias("other_item_id"), F.col("common").alias("common_buyers")
    )


ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT item_id, buyer_id FROM transactions),
p AS (
  SELECT x.item_id, y.item_id AS other_item_id, count(*) AS common_buyers
  FROM b x JOIN b y ON x.buyer_id = y.buyer_id AND x.item_id <> y.item_id GROUP BY ALL),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY common_buyers DESC, other_item_id) AS INTEGER) AS rank FROM p)
SELECT item_id, rank, other_item_id, common_buyers FROM r WHERE rank <= {k}
"""


def buyer_segments(transactions: DataFrame) -> DataFrame:
    """Every buyer with the time of the last order, the number of orders and the money spent, each also as a score from 1
    to 5 by how many buyers have less (5 is the latest, the most, the highest). Orders without a price spend nothing."""
    shared_dir(transactions.sparkSession)
    orders = dedup_transactions(transactions).where("buyer_id is not null")
    spent = F.round(F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0.0)), 2)
    buyers = orders.groupBy("buyer_id").agg(F.max("created_at").alias("last_order"), F.count("*").alias("orders"), spent.alias("spent"))
    return score_by_rank(buyers.checkpoint(), "buyer_id", {"last_order": "recency", "orders": "frequency", "spent": "spending"})


BUYER_SEGMENTS_SQL = """
WITH b AS (
  SELECT buyer_id, max(created_at) AS last_order, count(*) AS orders, round(coalesce(sum(price * quantity), 0), 2) AS spent
  FROM (""" + DEDUP_TRANSACTIONS_SQL + """) t WHERE buyer_id IS NOT NULL GROUP BY buyer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS spending
FROM b
"""
