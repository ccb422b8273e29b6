"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, root) of every linked id; ``links`` has columns a and b.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest id it knows.  The links
    end as one star for each component.  Neighbours are reduced to a minimum per
    node, never gathered, and the number of rounds grows with the logarithm of
    the longest chain.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        edges = materialize(edges.where("a <> b"))
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        near = edges.join(least, "a")
        edges = materialize(near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = now
