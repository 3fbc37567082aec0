"""Identify duplicate orders that were re-entered or corrected under different order ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from evenkeel.functions.fingerprint import text_digest
from evenkeel.operators.components import connected_components
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import materialize
from evenkeel.sources.tables import read_orders

# Texts up to this many characters, such as "VOID" or "no bill", are ignored as placeholders.
PLACEHOLDER_LENGTH = 16


def bill_links(orders: DataFrame) -> DataFrame:
    """Build an edge from each ``order_id`` sharing a bill text to that text's ``first_order_id``.

    One edge per id yields the same connected components as generating all pairs.
    """
    text = col("bill_raw_text")
    bills = orders.filter(length(text) > PLACEHOLDER_LENGTH)
    order_digests = materialize(
        bills.select(text_digest(text).alias("digest"), "order_id")
    )
    shared_digests = materialize(
        order_digests.groupBy("digest")
        .agg(
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
        )
        .filter(col("first_order_id") < col("last_order_id"))
        .drop("last_order_id")
    )
    return lookup_join(order_digests, shared_digests, "digest").drop("digest")


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group order ids that are transitively connected by shared bill texts."""
    edges = bill_links(read_orders(spark, data_dir))
    groups = connected_components(edges, "order_id", "first_order_id")
    return groups.toDF("order_id", "group_id", "group_size")
