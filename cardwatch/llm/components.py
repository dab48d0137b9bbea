"""Connected components of a link table, labelled by their smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    Each round points all neighbours of a node at the smallest of them, first
    among the larger ones, then among the smaller. Stars remain when nothing
    changes. Rounds grow with the logarithm of the longest chain; each one's
    links are stored, and counted while they are written. Self-links and
    repeated links do no harm; an empty table gives an empty result.
    """
    links = stored(links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                   .filter("low < high").distinct(), "links")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select("high", "low")).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
        larger = (both.filter("near > node").join(smallest, "node")
                  .select("low", F.col("near").alias("high")).filter("low < high").distinct())
        # Now every node points down; let its smaller neighbours meet at the smallest.
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        down = larger.join(smallest, "high")
        links = stored(down.select(F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
                       .filter("low < high").distinct(), "links")
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stored(members.union(links.select("low", "low").distinct()), "components")


def _fingerprint(links: DataFrame) -> tuple:
    """Changes whenever the links do."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())
