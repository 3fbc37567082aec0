"""Duplicate grouping using connected components over a graph of distinct values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from evenkeel.operators.components import component_leaves
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import materialize


def assign_duplicate_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that have duplicates or edges, with ``group`` and ``component_id`` added.

    Each node represents one distinct value, with a unique ``node`` id, a row count ``n_copies`` and
    a minimum row id ``first_id``. ``edges`` pairs a ``node`` with a ``neighbour``. ``group`` is the
    minimum node and ``component_id`` the minimum row id in the connected component. Because the
    graph is built on values, null and duplicate row ids cannot merge unrelated groups.
    """
    leaves = component_leaves(edges, "node", "neighbour").toDF("node", "group")
    roots = leaves.select(col("group").alias("node"), "group").distinct()
    members = materialize(
        nodes.join(leaves.union(roots), "node", "left")
        .filter((col("n_copies") > 1) | col("group").isNotNull())
        .withColumn("group", coalesce("group", "node"))
    )
    component_ids = members.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    return materialize(lookup_join(members, component_ids, "group"))
