"""Random sampling that is deterministic for a given seed, regardless of partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, stddev_samp

from evenkeel.functions.draws import DEFAULT_SEED, random_bits, random_fraction
from evenkeel.functions.measures import safe_divide, revenue
from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.ranking import top_per_group
from evenkeel.sources.schemas import ROW_TAG
from evenkeel.sources.tables import read_orders, read_prices


def sampled_avg_revenue(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the average order revenue and its standard error from a sample of the orders.

    Each row, including duplicates, is sampled independently before the join.
    """
    orders = read_orders(spark, data_dir, tagged=True).filter(
        all_not_null("num_pieces_sold")
    )
    sample = orders.filter(random_fraction(seed, "revenue sample", ROW_TAG) < fraction)
    n_sampled = count("*")
    return lookup_join(sample, read_prices(spark, data_dir), "product_id").agg(
        n_sampled.alias("n_sampled"),
        safe_divide(F.sum(revenue()), n_sampled).alias("est_avg_revenue"),
        safe_divide(stddev_samp(revenue()), sqrt(n_sampled)).alias("std_error"),
    )


def capped_product_sample(
    spark: SparkSession, data_dir: str, per_product: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of up to ``per_product`` distinct order ids for each product."""
    order_ids = read_orders(spark, data_dir).select("product_id", "order_id").distinct()
    random_key = random_bits(seed, "product sample", "product_id", "order_id")
    sample = top_per_group(
        order_ids, "product_id", [random_key, "order_id"], per_product
    )
    order_counts = order_ids.groupBy(col("product_id").alias("counted_id")).agg(
        count("*").alias("product_orders")
    )
    return sample.join(
        order_counts, col("product_id").eqNullSafe(col("counted_id"))
    ).select("product_id", "order_id", "product_orders")
