"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.rows import kept


def _stars(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least node it knows, then every node to that of its smaller ones."""
    both = links.union(links.select(F.col("b"), F.col("a"))).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.union(least.select("a", "m")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node: node, root.

    ``links`` has two columns of whole numbers; direction, repeats and links of a node to itself don't matter.
    Nodes without a link to another are absent.  Rounds grow with the logarithm of the longest chain.
    """
    now = kept(links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        total = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == state or not total[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        state, now = total, kept(_stars(now))
