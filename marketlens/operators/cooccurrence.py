"""Items that occur together in many baskets, without writing out every pair of a huge basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import join_small
from marketlens.operators.topk import top_k_per_group
from marketlens.session import shared_dir


# Partners of items that one task counts, on average. A partner takes about 500 bytes while it is counted and sorted.
PAIRS_PER_TASK = 1_000_000


def _item_pairs(rows: DataFrame) -> DataFrame:
    """(item, other, common) for every two items of one basket, in both directions.

    Each item is sent with its whole basket, and pairs are written out only where they are counted. All partners of an item
    meet in one task, so ranking them needs no further shuffle. The number of tasks follows the number of pairs, and an item
    with partners enough for a good part of a task has them dealt out: what a task holds doesn't grow with the input.
    """
    baskets = rows.groupBy("basket").agg(F.collect_set("item").alias("items")).select("items", (F.size("items").cast("bigint") - 1).alias("n"))
    baskets = baskets.where("n > 0").checkpoint()
    n_pairs = baskets.agg(F.sum(F.col("n") * (F.col("n") + 1))).first()[0] or 0
    tasks = max(2 * rows.sparkSession.sparkContext.defaultParallelism, -(-n_pairs // PAIRS_PER_TASK))
    sent = baskets.select(F.explode("items").alias("item"), "items", "n")
    busy = sent.groupBy("item").agg(F.sum("n").alias("n")).where(F.col("n") > PAIRS_PER_TASK // 10).select("item").checkpoint()
    keys, sent = ["item"], sent.drop("n")
    if not busy.isEmpty():
        keys = ["item", "share"]
        dealt = join_small(sent, busy, "item", "left_semi").select("item", F.explode("items").alias("other"))
        dealt = dealt.select("item", F.array("other").alias("items"), F.hash("other").alias("share"))
        sent = join_small(sent, busy, "item", "left_anti").withColumn("share", F.lit(None).cast("int")).unionByName(dealt)
    pairs = sent.repartition(tasks, *keys).select(*keys, F.explode("items").alias("other")).where("item != other")
    return pairs.groupBy(*keys, "other").agg(F.count("*").alias("common")).select("item", "other", "common")


def _in_wide_baskets(sets: DataFrame, k: int) -> DataFrame:
    """The first ``k`` partners of every item by wide baskets alone. Items in the same wide baskets have the same partners,
    so the search runs over distinct sets of baskets, each with its first items."""
    order = [F.desc("common"), F.col("other")]
    firsts = top_k_per_group(sets, ["wide_in"], [F.col("item")], k + 1).select(F.col("wide_in").alias("other_in"), F.col("item").alias("other"))
    places = sets.select("wide_in").distinct().select("wide_in", F.explode("wide_in").alias("basket"))
    others = places.select(F.col("wide_in").alias("other_in"), "basket")
    common = places.join(others, "basket").groupBy("wide_in", "other_in").agg(F.count("*").alias("common"))
    partners = top_k_per_group(common.join(firsts, "other_in"), ["wide_in"], order, k + 1)
    return sets.join(partners, "wide_in").where("item != other").select("item", "other", "common")


def _longer(rows: DataFrame, n: int) -> DataFrame:
    """The baskets with more than ``n`` rows, written once."""
    return rows.groupBy("basket").agg(F.count("*").alias("n")).where(F.col("n") > n).select("basket").checkpoint()


def most_common_partners(rows: DataFrame, item_col: str, basket_col: str, k: int = 10, wide: int = 1_000) -> DataFrame:
    """For every item the ``k`` other items that share most baskets with it: item, rank (from 1), other, common.

    Ties go to the smaller item. Repeated rows count once, and rows without an item or a basket don't count. Pairs are
    written out for baskets of at most ``wide`` items only. What wider ones add to such a pair is the overlap of the two
    items' wide baskets, and of the pairs that only wide baskets make, just the first ``k`` of an item matter: they are found
    among the distinct sets of wide baskets, of which one huge basket adds few. The result is exact in all cases.
    """
    shared_dir(rows.sparkSession)
    rows = rows.select(F.col(item_col).alias("item"), F.col(basket_col).alias("basket")).dropna()
    order = [F.desc("common"), F.col("other")]
    # Only a basket with many rows can have many items, so repeats are taken out of just those to find the wide ones.
    widest = _longer(rows, wide)
    if not widest.isEmpty():
        widest = _longer(join_small(rows, widest, "basket", "left_semi").distinct(), wide)
    if widest.isEmpty():
        return top_k_per_group(_item_pairs(rows), ["item"], order, k).select("item", "rank", "other", "common")
    sets = join_small(rows, widest, "basket", "left_semi").groupBy("item").agg(F.sort_array(F.collect_set("basket")).alias("wide_in")).checkpoint()
    pairs = _item_pairs(join_small(rows, widest, "basket", "left_anti"))
    pairs = pairs.join(sets, "item", "left").join(sets.toDF("other", "other_in"), "other", "left")
    overlap = F.coalesce(F.size(F.array_intersect("wide_in", "other_in")), F.lit(0))
    overlap = F.when(F.col("wide_in").isNotNull() & F.col("other_in").isNotNull(), overlap).otherwise(0)
    exact = top_k_per_group(pairs.select("item", "other", (F.col("common") + overlap).alias("common")), ["item"], order, k)
    # A pair found both ways counts with its full number, which is the larger one.
    found = exact.drop("rank").unionByName(_in_wide_baskets(sets, k)).groupBy("item", "other").agg(F.max("common").alias("common"))
    return top_k_per_group(found, ["item"], order, k).select("item", "rank", "other", "common")
