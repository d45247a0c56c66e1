"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir


def _digest(links: DataFrame) -> tuple:
    """The number of links and a sum of their hashes, to tell whether two sets are equal."""
    hashes = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashes)).first())


def _links(*ends: tuple[str, str]) -> Column:
    return F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("root")) for a, b in ends])


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` but a component's smallest, that smallest node: node, root.

    ``links`` has two columns of ids.  Each round points every neighbour at the
    smallest one it shares a node with (Kiveris et al., Connected Components in
    MapReduce and Beyond); the links shrink towards one star per component, in
    a number of rounds that grows with the logarithm of the graph.  Rounds are
    checkpointed, so a lost executor costs one round at most.
    """
    shared_dir(links.sparkSession)  # registers the folder that checkpoint() writes to
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = (
        links.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
        .checkpoint()
    )
    before = _digest(stars)
    while before[0]:
        # Links both ways come from one scan: a union would double the tasks, and their files.
        both = stars.select(F.inline(_links(("node", "root"), ("root", "node"))))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        # Larger neighbours of a node move to its smallest one.
        large = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
        )
        # So do smaller neighbours, and the node itself.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        moved = large.join(least, "node").select(F.inline(_links(("node", "least"), ("root", "least"))))
        stars = moved.where("node > root").distinct().checkpoint()
        after = _digest(stars)
        if after == before:
            break
        before = after
    return stars
