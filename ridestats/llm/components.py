"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestats.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """id and component, the smallest id connected with it, for every id in ``links`` (a, b).

    Each round moves links towards smaller ids in two steps: every larger
    neighbour of an id is linked with the id's smallest neighbour, then every
    smaller one is. Links become stars around the smallest ids after a number
    of rounds that grows with the logarithm of the graph. Neighbourhoods are
    never gathered, only their minimum.
    """
    links = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    )
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a")
        links = materialize(
            moved.select("a", F.col("least").alias("b"))
            .union(moved.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b"), F.col("b")).distinct())
