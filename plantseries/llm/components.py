"""Distributed connected components using the large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantseries.operators.joins import join_lookup
from plantseries.storage.scratch import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Edges are redirected to smaller nodes until the graph is a star forest, which takes
    few iterations even for long chains. Neighbours are reduced by partial aggregation and never collected into a list.
    """
    src_col, dst_col = pairs.columns
    oriented_edges = pairs.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize(oriented_edges.filter("node != root"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = join_lookup(
        edges.withColumnRenamed("root", "via"),
        min_neighbours,
        ["via"],
        "left",
        split_by=["node"],
    )
    return joined.select("node", F.coalesce("lowest", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = join_lookup(edges, min_neighbours, ["node"], split_by=["root"])
    return joined.selectExpr(
        "if(root = lowest, node, root) as node", "lowest as root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "inline(array(struct(node, true as is_child), struct(root as node, false as is_child)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.filter("is_child and degree > 1").count() == 0
