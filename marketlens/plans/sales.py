"""Seller and order reports over ``transactions``, with names and birthdays from ``client``.

Every report counts *distinct* order rows: an exact repeated delivery counts once, while a reused ``order_id`` with
other values counts again. De-duplication is a hash aggregate on all columns; the report's own grouping follows
as a second, partial aggregate. Two shuffles look like one too many, but grouping by the report key first would put
a hot seller (one seller can hold a large share of all orders) into a single task, while the hash of the whole
row spreads it evenly and the partial aggregate shrinks it before the second shuffle.

The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect) over the raw tables; the tests run them
as an independent check. Placeholders in braces are the job parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import DateLike, day_of, has_birthday, in_period, year_month
from marketlens.functions.keys import category_key
from marketlens.operators.dedup import distinct_rows, latest_per_key
from marketlens.operators.joins import join_small
from marketlens.operators.stats import distinct_estimate
from marketlens.operators.topk import top_k_per_group
from marketlens.session import shared_dir

DEFAULT_THRESHOLD = 1500


def _amount() -> F.Column:
    return F.col("price") * F.col("quantity")


def client_names(client: DataFrame) -> DataFrame:
    return client.select(F.col("client_id").alias("seller_id"), "name")


def birthday_clients(client: DataFrame, as_of: DateLike | None) -> DataFrame:
    """Clients whose birthday falls on ``as_of`` (same month and day; a null birth date never matches)."""
    return client.where(has_birthday("birth_date", as_of)).select("client_id", "birth_date")


def seller_sales_count(
    transactions: DataFrame, start: DateLike, end: DateLike, whole_end_day: bool = False
) -> DataFrame:
    """Orders per seller in a period: distinct rows with ``start 00:00 <= created_at <= end 00:00``.

    Orders, not units: quantity does not matter. A null seller is its own group.
    """
    rows = distinct_rows(transactions.where(in_period("created_at", start, end, whole_end_day)))
    return rows.groupBy("seller_id").agg(F.count(F.lit(1)).alias("total_sells"))


SELLER_SALES_COUNT_SQL = """
SELECT seller_id, CAST(count(*) AS BIGINT) AS total_sells
FROM (SELECT DISTINCT * FROM transactions
      WHERE created_at BETWEEN TIMESTAMP '{start} 00:00:00' AND TIMESTAMP '{end} 00:00:00') t
GROUP BY seller_id
"""


def birthday_sellers(
    client: DataFrame,
    transactions: DataFrame,
    as_of: DateLike | None,
    start: DateLike,
    end: DateLike,
    threshold: int = DEFAULT_THRESHOLD,
    how: str = "left",
    whole_end_day: bool = False,
) -> DataFrame:
    """Clients with a birthday on ``as_of`` and their order count in the period when it exceeds ``threshold``.

    ``how='left'`` keeps every birthday client, with a null count unless it is above the threshold; ``how='inner'``
    keeps only birthday clients who are also above it. Orders are first narrowed to the birthday clients with a
    size-checked broadcast semi-join, so only their rows reach the de-duplication shuffle.
    """
    birthdays = birthday_clients(client, as_of)
    in_range = transactions.where(in_period("created_at", start, end, whole_end_day))
    theirs = join_small(in_range, birthdays.select(F.col("client_id").alias("seller_id")), "seller_id", "left_semi")
    counts = (
        distinct_rows(theirs)
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("total_sells"))
        .where(F.col("total_sells") > threshold)
    )
    joined = birthdays.join(counts, birthdays.client_id == counts.seller_id, how)
    return joined.select("client_id", "birth_date", F.col("total_sells").cast("bigint").alias("total_sells"))


BIRTHDAY_SELLERS_SQL = """
WITH sales AS (
  SELECT seller_id, count(*) AS total_sells
  FROM (SELECT DISTINCT * FROM transactions
        WHERE created_at BETWEEN TIMESTAMP '{start} 00:00:00' AND TIMESTAMP '{end} 00:00:00') t
  GROUP BY seller_id HAVING count(*) > {threshold}
), birthdays AS (
  SELECT client_id, birth_date FROM client
  WHERE month(birth_date) = month(DATE '{as_of}') AND day(birth_date) = day(DATE '{as_of}')
)
SELECT b.client_id, b.birth_date, CAST(s.total_sells AS BIGINT) AS total_sells
FROM birthdays b LEFT JOIN sales s ON b.client_id = s.seller_id
"""


def birthday_top_sellers(
    client: DataFrame,
    transactions: DataFrame,
    as_of: DateLike | None,
    start: DateLike,
    end: DateLike,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Birthday clients who also sold more than ``threshold`` orders in the period; the count is never null."""
    return birthday_sellers(client, transactions, as_of, start, end, threshold, how="inner")


BIRTHDAY_TOP_SELLERS_SQL = BIRTHDAY_SELLERS_SQL.replace("LEFT JOIN", "JOIN")


def seller_peaks(
    transactions: DataFrame,
    client: DataFrame,
    as_of: DateLike | None,
    start: DateLike,
    end: DateLike,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Sellers with more than ``threshold`` orders at one exact ``created_at`` in the period.

    One row per (seller, timestamp) group above the threshold, without the timestamp, so rows can repeat.
    ``birth_date`` is filled only when the seller's birthday falls on ``as_of``.
    """
    rows = distinct_rows(transactions.where(in_period("created_at", start, end)))
    peaks = (
        rows.groupBy("seller_id", "created_at")
        .agg(F.count(F.lit(1)).alias("total_sells"))
        .where(F.col("total_sells") > threshold)
    )
    birthdays = birthday_clients(client, as_of)
    joined = peaks.join(birthdays, peaks.seller_id == birthdays.client_id, "left")
    return joined.select("seller_id", F.col("total_sells").cast("bigint").alias("total_sells"), "birth_date")


SELLER_PEAKS_SQL = """
WITH peaks AS (
  SELECT seller_id, created_at, count(*) AS total_sells
  FROM (SELECT DISTINCT * FROM transactions
        WHERE created_at BETWEEN TIMESTAMP '{start} 00:00:00' AND TIMESTAMP '{end} 00:00:00') t
  GROUP BY seller_id, created_at HAVING count(*) > {threshold}
), birthdays AS (
  SELECT client_id, birth_date FROM client
  WHERE month(birth_date) = month(DATE '{as_of}') AND day(birth_date) = day(DATE '{as_of}')
)
SELECT p.seller_id, CAST(p.total_sells AS BIGINT) AS total_sells, b.birth_date
FROM peaks p LEFT JOIN birthdays b ON p.seller_id = b.client_id
"""


def _matched_categories(transactions: DataFrame, category_ids: DataFrame) -> DataFrame:
    """Orders whose category text stands for one of ``category_ids``; adds the integer as ``matched_id``.

    ``category_ids`` is a list of distinct ids (and optionally names), joined with a size-checked broadcast so the
    order table is never shuffled for it.
    """
    keyed = transactions.withColumn("matched_id", category_key("category_id"))
    ids = category_ids.withColumnRenamed("category_id", "matched_id")
    return join_small(keyed, ids, "matched_id", "inner")


def _sales_totals(rows: DataFrame, keys: list) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("quantity").alias("total_items_sold"),
        F.sum(_amount()).alias("sell_amount"),
        F.count(F.lit(1)).alias("total_sells"),
    )


def monthly_category_sales(
    transactions: DataFrame, category: DataFrame, client: DataFrame, category_name: str
) -> DataFrame:
    """Units, revenue and orders per seller, month and stored category text, for the categories named
    ``category_name`` (exact text), with the seller's name.

    The chosen categories are joined before aggregating rather than after: only their orders are de-duplicated
    and grouped. Texts '23' and '023' stay separate rows with the same ``category_id``.
    """
    chosen = category.where(F.col("category_name") == F.lit(category_name)).select("category_id").distinct()
    rows = distinct_rows(_matched_categories(transactions, chosen))
    totals = _sales_totals(rows.withColumn("year_month", year_month("created_at")),
                           ["seller_id", "year_month", "category_id", "matched_id"])
    named = totals.join(client_names(client), "seller_id", "left")
    return named.select(
        F.col("matched_id").alias("category_id"),
        "name",
        "seller_id",
        "year_month",
        F.col("total_items_sold").cast("bigint").alias("total_items_sold"),
        F.col("sell_amount").cast("double").alias("sell_amount"),
        F.col("total_sells").cast("bigint").alias("total_sells"),
    )


CATEGORY_KEY_SQL = (
    "CASE WHEN regexp_full_match(trim({col}), '[0-9]+') THEN TRY_CAST(trim({col}) AS BIGINT) END"
)

MONTHLY_CATEGORY_SALES_SQL = """
WITH chosen AS (SELECT DISTINCT category_id FROM category WHERE category_name = '{category_name}'),
t AS (SELECT DISTINCT * FROM transactions),
g AS (
  SELECT seller_id, strftime(created_at, '%Y-%m') AS year_month, category_id AS cat_text,
         CAST(sum(quantity) AS BIGINT) AS total_items_sold, sum(price * quantity) AS sell_amount,
         CAST(count(*) AS BIGINT) AS total_sells
  FROM t GROUP BY 1, 2, 3
)
SELECT c.category_id, cl.name, g.seller_id, g.year_month, g.total_items_sold, g.sell_amount, g.total_sells
FROM g JOIN chosen c ON """ + CATEGORY_KEY_SQL.format(col="g.cat_text") + """ = c.category_id
LEFT JOIN client cl ON g.seller_id = cl.client_id
"""


def monthly_sales_all_categories(transactions: DataFrame, client: DataFrame) -> DataFrame:
    """Units, revenue and orders per seller, month and stored category text (null is its own group), with names."""
    rows = distinct_rows(transactions).withColumn("year_month", year_month("created_at"))
    totals = _sales_totals(rows, ["seller_id", "year_month", "category_id"])
    named = totals.join(client_names(client), "seller_id", "left")
    return named.select(
        "seller_id",
        "year_month",
        "category_id",
        "name",
        F.col("total_items_sold").cast("bigint").alias("total_items_sold"),
        F.col("sell_amount").cast("double").alias("sell_amount"),
        F.col("total_sells").cast("bigint").alias("total_sells"),
    )


MONTHLY_SALES_ALL_CATEGORIES_SQL = """
WITH g AS (
  SELECT seller_id, strftime(created_at, '%Y-%m') AS year_month, category_id,
         CAST(sum(quantity) AS BIGINT) AS total_items_sold, sum(price * quantity) AS sell_amount,
         CAST(count(*) AS BIGINT) AS total_sells
  FROM (SELECT DISTINCT * FROM transactions) t GROUP BY 1, 2, 3
)
SELECT g.seller_id, g.year_month, g.category_id, cl.name, g.total_items_sold, g.sell_amount, g.total_sells
FROM g LEFT JOIN client cl ON g.seller_id = cl.client_id
"""


def changed_months(saved: DataFrame, now: DataFrame) -> DataFrame:
    """The months (``year_month``) in which two versions of the monthly sales differ, apart from rounding of sell_amount."""
    keys, facts = ["seller_id", "year_month", "category_id"], ["name", "total_items_sold", "total_sells"]
    both = saved.select(*keys, *facts, "sell_amount").union(now.select(*keys, *facts, "sell_amount"))
    amount = F.col("sell_amount")
    rows = both.groupBy(*keys).agg(
        F.count("*").alias("versions"), F.count(amount).alias("amounts"), F.min(amount).alias("least"), F.max(amount).alias("most"),
        F.min(F.struct(*facts)).alias("a"), F.max(F.struct(*facts)).alias("b"),
    )
    gap = F.coalesce(F.col("most") - F.col("least") > 1e-9 * F.greatest(F.abs("most"), F.abs("least"), F.lit(1.0)), F.lit(False))
    same = (F.col("versions") == 2) & (F.col("amounts") != 1) & F.col("a").eqNullSafe(F.col("b")) & ~gap
    return rows.where(~same).select("year_month").distinct()


def category_monthly_totals(transactions: DataFrame, category: DataFrame) -> DataFrame:
    """Units, revenue, orders and distinct sellers per matched category and month, over all sellers."""
    ids = category.select("category_id").distinct()
    rows = distinct_rows(_matched_categories(transactions, ids)).withColumn("year_month", year_month("created_at"))
    totals = rows.groupBy("matched_id", "year_month").agg(
        F.sum("quantity").alias("total_items_sold"),
        F.sum(_amount()).alias("sell_amount"),
        F.count(F.lit(1)).alias("total_sells"),
        F.count_distinct("seller_id").alias("sellers"),
    )
    names = category.select(F.col("category_id").alias("matched_id"), "category_name")
    named = join_small(totals, names, "matched_id", "left")
    return named.select(
        F.col("matched_id").alias("category_id"),
        "year_month",
        "category_name",
        F.col("total_items_sold").cast("bigint").alias("total_items_sold"),
        F.col("sell_amount").cast("double").alias("sell_amount"),
        F.col("total_sells").cast("bigint").alias("total_sells"),
        F.col("sellers").cast("bigint").alias("sellers"),
    )


CATEGORY_MONTHLY_TOTALS_SQL = """
WITH t AS (
  SELECT *, """ + CATEGORY_KEY_SQL.format(col="category_id") + """ AS matched_id
  FROM (SELECT DISTINCT * FROM transactions) d
)
SELECT c.category_id, strftime(t.created_at, '%Y-%m') AS year_month, c.category_name,
       CAST(sum(t.quantity) AS BIGINT) AS total_items_sold, sum(t.price * t.quantity) AS sell_amount,
       CAST(count(*) AS BIGINT) AS total_sells, CAST(count(DISTINCT t.seller_id) AS BIGINT) AS sellers
FROM t JOIN category c ON t.matched_id = c.category_id
GROUP BY c.category_id, year_month, c.category_name
"""


def top_sellers_per_category_month(transactions: DataFrame, category: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest revenue in each matched category and month (nulls last, ties by id)."""
    ids = category.select("category_id").distinct()
    rows = distinct_rows(_matched_categories(transactions, ids)).withColumn("year_month", year_month("created_at"))
    per_seller = rows.groupBy("matched_id", "year_month", "seller_id").agg(
        F.sum(_amount()).alias("sell_amount"), F.count(F.lit(1)).alias("total_sells")
    )
    ranked = top_k_per_group(
        per_seller,
        ["matched_id", "year_month"],
        [F.col("sell_amount").desc_nulls_last(), F.col("seller_id").asc_nulls_first()],
        k,
    )
    return ranked.select(
        F.col("matched_id").alias("category_id"),
        "year_month",
        F.col("rank").cast("int").alias("rank"),
        "seller_id",
        F.col("sell_amount").cast("double").alias("sell_amount"),
        F.col("total_sells").cast("bigint").alias("total_sells"),
    )


TOP_SELLERS_PER_CATEGORY_MONTH_SQL = """
WITH t AS (
  SELECT *, """ + CATEGORY_KEY_SQL.format(col="category_id") + """ AS matched_id
  FROM (SELECT DISTINCT * FROM transactions) d
), s AS (
  SELECT t.matched_id AS category_id, strftime(t.created_at, '%Y-%m') AS year_month, t.seller_id,
         sum(t.price * t.quantity) AS sell_amount, CAST(count(*) AS BIGINT) AS total_sells
  FROM t WHERE t.matched_id IN (SELECT category_id FROM category)
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id, year_month
                                    ORDER BY sell_amount DESC NULLS LAST, seller_id ASC) AS INTEGER) AS rank
  FROM s
)
SELECT category_id, year_month, rank, seller_id, sell_amount, total_sells FROM r WHERE rank <= {k}
"""


def seller_activity_summary(transactions: DataFrame, client: DataFrame) -> DataFrame:
    """Per seller: orders, units, revenue, distinct buyers, first and last sale, active months, and name."""
    rows = distinct_rows(transactions)
    summary = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum(_amount()).alias("revenue"),
        F.count_distinct("buyer_id").alias("buyers"),
        F.min("created_at").alias("first_sale"),
        F.max("created_at").alias("last_sale"),
        F.count_distinct(year_month("created_at")).alias("active_months"),
    )
    named = summary.join(client_names(client), "seller_id", "left")
    return named.select(
        "seller_id",
        "name",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("units").cast("bigint").alias("units"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("buyers").cast("bigint").alias("buyers"),
        "first_sale",
        "last_sale",
        F.col("active_months").cast("bigint").alias("active_months"),
    )


SELLER_ACTIVITY_SUMMARY_SQL = """
WITH s AS (
  SELECT seller_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
         sum(price * quantity) AS revenue, CAST(count(DISTINCT buyer_id) AS BIGINT) AS buyers,
         min(created_at) AS first_sale, max(created_at) AS last_sale,
         CAST(count(DISTINCT strftime(created_at, '%Y-%m')) AS BIGINT) AS active_months
  FROM (SELECT DISTINCT * FROM transactions) t GROUP BY seller_id
)
SELECT s.seller_id, c.name, s.orders, s.units, s.revenue, s.buyers, s.first_sale, s.last_sale, s.active_months
FROM s LEFT JOIN client c ON s.seller_id = c.client_id
"""


def daily_sales(transactions: DataFrame) -> DataFrame:
    """Marketplace totals per calendar day of ``created_at``: orders, units, revenue, active sellers and buyers."""
    rows = distinct_rows(transactions)
    totals = rows.groupBy(day_of("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum(_amount()).alias("revenue"),
        F.count_distinct("seller_id").alias("sellers"),
        F.count_distinct("buyer_id").alias("buyers"),
    )
    return totals.select(
        "day",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("units").cast("bigint").alias("units"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("sellers").cast("bigint").alias("sellers"),
        F.col("buyers").cast("bigint").alias("buyers"),
    )


DAILY_SALES_SQL = """
SELECT CAST(created_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       sum(price * quantity) AS revenue, CAST(count(DISTINCT seller_id) AS BIGINT) AS sellers,
       CAST(count(DISTINCT buyer_id) AS BIGINT) AS buyers
FROM (SELECT DISTINCT * FROM transactions) t GROUP BY 1
"""

# Preference among different rows that share an order_id: the latest version first.
ORDER_PREFERENCE = [
    "created_at",
    "quantity",
    "buyer_id",
    "seller_id",
    "item_id",
    "category_id",
    "condition",
    "shipping",
    "price",
]


def dedup_transactions(transactions: DataFrame) -> DataFrame:
    """One row per ``order_id``: exact repeats collapse, reused ids resolve to the latest version.

    Latest ``created_at`` wins, then the larger quantity, then the greatest remaining values (nulls lowest). The
    result is a fixed point: applying it again returns the same rows.
    """
    return latest_per_key(transactions, ["order_id"], ORDER_PREFERENCE)


DEDUP_TRANSACTIONS_SQL = """
SELECT order_id, buyer_id, seller_id, created_at, item_id, category_id, condition, shipping, price, quantity
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      created_at DESC NULLS LAST, quantity DESC NULLS LAST, buyer_id DESC NULLS LAST, seller_id DESC NULLS LAST,
      item_id DESC NULLS LAST, category_id DESC NULLS LAST, condition DESC NULLS LAST, shipping DESC NULLS LAST,
      price DESC NULLS LAST) AS rn
  FROM transactions
) r WHERE rn = 1
"""


def approx_distinct_buyers(transactions: DataFrame, lg_k: int = 13) -> DataFrame:
    """Estimated distinct buyers per seller and month, from mergeable sketches (repeats cannot change a distinct
    count, so no de-duplication pass is needed)."""
    return transactions.groupBy("seller_id", year_month("created_at").alias("year_month")).agg(
        distinct_estimate("buyer_id", lg_k).cast("bigint").alias("buyers_est")
    )


def approx_top_sellers(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all distinct order rows, with their order counts.

    Counts are exact (a partial aggregate per seller is small), which is within any tolerance asked of an
    estimate. The per-seller counts are checkpointed once so the total and the filter read the same numbers.
    """
    counts = distinct_rows(transactions).groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders_est"))
    shared_dir(transactions.sparkSession)
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("orders_est").alias("n")).first()["n"] or 0
    return counts.where(F.col("orders_est") >= F.lit(min_share * total)).select(
        "seller_id", F.col("orders_est").cast("bigint").alias("orders_est")
    )


def seller_repeat_buyers(transactions: DataFrame) -> DataFrame:
    """Per seller and month: distinct buyers, buyers with two or more distinct orders, and their share.

    Two partial aggregates: distinct order rows are counted per (seller, month, buyer), then buyers per
    (seller, month); a hot seller is spread by the buyer key in the first step.
    """
    rows = distinct_rows(transactions).where(F.col("buyer_id").isNotNull())
    per_buyer = rows.groupBy("seller_id", year_month("created_at").alias("year_month"), "buyer_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    per_seller = per_buyer.groupBy("seller_id", "year_month").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") >= 2).alias("repeat_buyers")
    )
    return per_seller.select(
        "seller_id",
        "year_month",
        F.col("buyers").cast("bigint").alias("buyers"),
        F.col("repeat_buyers").cast("bigint").alias("repeat_buyers"),
        (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share"),
    )


SELLER_REPEAT_BUYERS_SQL = """
WITH b AS (
  SELECT seller_id, strftime(created_at, '%Y-%m') AS year_month, buyer_id, count(*) AS orders
  FROM (SELECT DISTINCT * FROM transactions) t WHERE buyer_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT seller_id, year_month, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE orders >= 2) AS BIGINT) AS repeat_buyers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_share
FROM b GROUP BY 1, 2
"""
