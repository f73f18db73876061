"""Connected components of a table of links, computed by Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.shared import store


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link (columns a and b, integers);
    the root is the smallest node that can be reached.

    Each step ties every node's larger neighbours to the smallest one, then every
    node's smaller neighbours, until each component is a star.  A node with very
    many links is never gathered in one task: its smallest neighbour comes from
    a partial aggregate, and the join splits its rows."""
    edges = store(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())
        if now == before:
            break
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .filter("a <> b").distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = larger.join(smallest, "a")
        edges = store(tied.select("a", F.col("least").alias("b"))
                      .union(tied.filter("b <> least").select("b", "least")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
