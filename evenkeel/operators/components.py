"""Connected components for graphs of any size and diameter.

A node's parent is the minimum of the node and its neighbours. Edges are rewired towards
ancestors until every component is a star. Each iteration shrinks paths to a fraction of their
length, so even long paths converge in a few iterations.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import materialize

logger = logging.getLogger(__name__)


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (minimum node id) and ``size``."""
    leaves = component_leaves(edges_df, src_col, dst_col)
    sizes = leaves.groupBy("component").agg((count("*") + 1).alias("size"))
    roots = sizes.select(col("component").alias("node"), "component", "size")
    return roots.unionByName(lookup_join(leaves, sizes, "component"))


def component_leaves(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node it can reach."""
    edges = materialize(_canonicalize_edges(edges_df, col(src_col), col(dst_col)))
    n_passes = 0
    while not _is_star_forest(edges):
        edges = materialize(_rewire(edges))
        n_passes += 1
    logger.info("The components settled after %d passes", n_passes)
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("n_links"), F.max("is_high").alias("high")
    )
    return nodes.filter((nodes.high == 1) & (nodes.n_links > 1)).count() == 0


def _rewire(edges: DataFrame) -> DataFrame:
    """Run one rewiring iteration, preserving components and never increasing the edge count.

    An edge to a parent is redirected to the grandparent. Any other edge is replaced by an edge
    between the parents of its endpoints.
    """
    parents = edges.groupBy("high").min("low")
    joined = lookup_join(edges, parents.toDF("high", "high_parent"), "high")
    joined = lookup_join(
        joined, parents.toDF("low", "low_parent"), "low", "left", count_keys_in=edges
    )
    is_parent_edge = col("low") == col("high_parent")
    return _canonicalize_edges(
        joined,
        when(is_parent_edge, col("high")).otherwise(col("high_parent")),
        coalesce("low_parent", "low"),
    )


def _canonicalize_edges(df: DataFrame, node: Column, other: Column) -> DataFrame:
    high = greatest(node, other).alias("high")
    low = least(node, other).alias("low")
    return df.filter(node != other).select(high, low).distinct()
