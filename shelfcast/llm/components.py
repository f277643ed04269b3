"""Connected components via iterative joins, for graphs too large for a single machine.

In each iteration a node takes its smallest neighbour as parent and shortcuts to its grandparent,
and all other edges are rewired to their endpoints' parents. Even long chains converge quickly. See
Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.skew import lookup_join
from shelfcast.sources.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its component's minimum id as ``root``.

    Root nodes are omitted from the result. Edges are undirected and may contain duplicates.
    """
    edges = stage(_orient_edges(edge_list, *map(F.col, edge_list.columns), F.lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = stage(edges.groupBy("node").agg(F.min("root").alias("parent")))
        grandparents = parents.toDF("root", "grandparent")
        joined = lookup_join(edges, parents, ["node"], spread_by=["root"])
        joined = lookup_join(joined, grandparents, ["root"], "left", spread_by=["node"])
        is_parent_edge = F.col("root") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        changed = ~is_parent_edge | F.isnotnull("grandparent")
        edges = stage(
            _orient_edges(joined, src, F.coalesce("grandparent", "root"), changed)
        )
    return edges.select("node", "root")


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Orient edges from the larger id to the smaller, dropping self-loops and duplicates."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return (
        edges.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
    )
