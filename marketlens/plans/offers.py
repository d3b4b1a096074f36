"""Listings that offer the same product, and where each one's price stands among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def competing_offers(details: DataFrame) -> DataFrame:
    """Compare listings of one product: those whose titles have the same words, in any order and case.

    ``details`` has one row per listing with id, title, price and seller_id, and is read twice. Returns id, product (the
    smallest id that offers it), seller_id, price, offers, lowest_price and price_rank, for products with two listings or
    more. Equal prices share a rank; a listing without a price counts as an offer but has no rank. Titles without words
    are left out.

    Prices are ranked over the distinct prices of a product, so a product that very many listings offer is never gathered in
    one task; its listings then meet their price's row in a join that adaptive execution can split.
    """
    words = F.filter(F.split(F.lower("title"), " "), lambda word: word != "")
    named = details.where(F.size(words) > 0).select("id", "seller_id", "price", F.array_join(F.array_sort(words), " ").alias("words"))
    prices = named.groupBy("words", "price").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    product = Window.partitionBy("words")
    cheaper = product.orderBy(F.col("price").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = prices.select(
        "words",
        F.col("price").alias("at"),
        F.min("first").over(product).alias("product"),
        F.sum("n").over(product).alias("offers"),
        F.min("price").over(product).alias("lowest_price"),
        F.when(F.col("price").isNotNull(), 1 + F.coalesce(F.sum("n").over(cheaper), F.lit(0))).alias("price_rank"),
    ).where("offers > 1")
    found = named.join(ranked.withColumnRenamed("words", "of"), (F.col("words") == F.col("of")) & F.col("price").eqNullSafe(F.col("at")))
    return found.select("id", "product", "seller_id", "price", "offers", "lowest_price", "price_rank")
