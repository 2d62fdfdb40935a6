"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presspanel.session import shared_dir


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to its smallest neighbour (or itself, if smaller).

    With ``larger_only`` the larger neighbours move, else the node and its smaller ones.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else links
    # a > b in ``links``; in ``both`` each link is seen from either end.
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = both.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of one comparable type; direction, repeats and loops
    do not matter. Nodes without a link to another node are left out. Alternating
    star steps end after a number of rounds that grows with the logarithm of the
    graph; each is stored, so that a lost executor costs one round at most.
    """
    shared_dir(links.sparkSession)
    one, two = links.columns
    links = links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).where("a > b").distinct()
    links = links.checkpoint()
    state = None
    while True:
        links = _stars(_stars(links, larger_only=True), larger_only=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
