"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The groups that ``links`` form, directly or through others: one row (node, component) for every linked node, with
    the smallest node of its group as component. Links with a null end are ignored.

    Every round, a node keeps one link, to the smallest node that it knows. Its other links pass on to the nodes at their
    far ends, and every kept link skips to where the next one leads, so that even a long chain shrinks by half. The smallest
    node of a large group is only ever one side of a join against unique keys, which adaptive execution can split.
    Rounds are checkpointed in the shared folder.
    """
    shared_dir(links.sparkSession)
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"), F.col(a).isNull() | F.col(b).isNull())
    stars = pairs.toDF("node", "low", "loose").where("not loose and node != low").select("node", "low").distinct().checkpoint()
    while True:
        up = stars.groupBy("node").agg(F.min("low").alias("least"))
        passed_on = stars.join(up, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"), F.lit(True))
        above = up.select(F.col("node").alias("least"), F.col("least").alias("top"))
        kept = up.join(above, "least", "left").select("node", F.coalesce("top", "least").alias("low"), F.col("top").isNotNull())
        links_now = kept.toDF("node", "low", "open").union(passed_on).groupBy("node", "low").agg(F.max("open").alias("open")).checkpoint()
        stars = links_now.select("node", "low")
        if links_now.where("open").isEmpty():
            members = stars.select("node", F.col("low").alias("component"))
            return members.union(stars.select("low", "low").distinct())
