"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxflow.llm import corpus


def _least(links: DataFrame) -> DataFrame:
    """Each node of column a with its smallest neighbour or itself, whichever is smaller."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two columns of whole numbers, a and b, in any order and with repeats. Returns node
    and component, the smallest node that can be reached. Nodes pass links on to their smallest
    neighbour, in turns for larger and for smaller neighbours, until every node is linked straight to
    the smallest one. That takes about as many turns as the logarithm of the longest path. Only sums
    over the links reach the driver.
    """
    links = corpus.keep(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = state
        both = links.union(links.select("b", "a"))
        larger = (both.join(_least(both), "a").filter(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = _least(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        links = corpus.keep(smaller.filter("a <> b").distinct(), "links")
