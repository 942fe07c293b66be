"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed


# Share of the edges after which a step counts as having shortened too little.
MOST = 0.75


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every
    node in ``edges`` (columns ``a`` and ``b``).

    Each step gives every node its first neighbour or itself as parent and
    replaces both ends of each edge by their parents, until no edge is left.
    Their own order collapses stars around small nodes at once, but moves along a
    path of growing nodes by one; a shuffled order about halves any path. The order
    changes whenever a step leaves most edges. Parents and remaining edges are
    written to the shared folder, so a lost executor costs a step at most.
    """
    edges = checkpointed(edges.select("a", "b").filter("a <> b").distinct())
    steps, shuffled, n = [], False, edges.count()
    while not steps or n:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if not shuffled:
            parents = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
        else:
            place = [F.struct(F.xxhash64(c, F.lit(len(steps))).alias("place"), F.col(c).alias("at")) for c in ("node", "b")]
            first = both.groupBy(F.col("a").alias("node")).agg(F.least(place[0], F.min(place[1]))["at"].alias("_first"))
            # Named after their smallest node, groups keep the smallest of the component.
            parents = first.select("node", F.min("node").over(Window.partitionBy("_first")).alias("component"))
        parents = checkpointed(parents)
        steps.append(parents)
        a = parents.withColumnsRenamed({"node": "a", "component": "_a"})
        b = parents.withColumnsRenamed({"node": "b", "component": "_b"})
        edges = checkpointed(
            edges.join(a, "a").join(b, "b").filter("_a <> _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct()
        )
        before, n = n, edges.count()
        shuffled ^= n > MOST * before
    # From the last step, which has the fewest nodes, back to the first.
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        found = checkpointed(
            steps.pop().join(later, "component", "left").select("node", F.coalesce("_next", "component").alias("component"))
        )
    return found
