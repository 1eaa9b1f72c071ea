"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the least node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.join(least, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the least of them. Links go from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).unionByName(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: columns ``node``, ``component``.

    ``links`` has two columns of one orderable type, in either direction and
    with repeats. Nodes without a link to another node are not returned. Star
    operations alternate until nothing changes, which takes a number of passes
    logarithmic in the size of a component. Each is a join with one row per
    node, so a node with very many links is split over tasks.
    """
    a, b = (F.col(c) for c in links.columns)
    links = cut_lineage(links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = cut_lineage(_small_star(_large_star(links)))
