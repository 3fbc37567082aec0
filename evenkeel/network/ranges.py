"""Similarity between sellers' product ranges."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.functions.measures import safe_divide
from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.overlap import set_overlaps
from evenkeel.plans.lineage import materialize
from evenkeel.sources.tables import read_orders


def product_range_overlaps(seller_products: DataFrame) -> DataFrame:
    """Compute the shared product count and Jaccard ``overlap`` for each pair of sellers.

    ``seller_products`` must contain distinct (seller, product) pairs.
    """
    pairs = set_overlaps(seller_products, "seller_id", "product_id")
    return pairs.withColumn(
        "overlap", safe_divide(pairs.n_shared, pairs.n_either)
    ).withColumnsRenamed({"owner_a": "seller_a", "owner_b": "seller_b"})


def seller_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product range overlap for each pair of sellers with a product in common."""
    orders = read_orders(spark, data_dir).filter(
        all_not_null("seller_id", "product_id")
    )
    return product_range_overlaps(
        materialize(orders.select("seller_id", "product_id").distinct())
    )
