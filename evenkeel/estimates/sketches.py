"""Approximate aggregations that shuffle fixed-size sketches instead of rows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
)

from evenkeel.functions.measures import revenue, sum_or_zero, week_start
from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.joins import lookup_join, union_by_name
from evenkeel.operators.quantiles import sketched_percentiles
from evenkeel.sources.tables import labels, read_orders, read_prices, write_table
from evenkeel.sources.workspace import resolve_output_folder

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
HLL_LOG2_REGISTERS = 14


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold, per day and overall."""
    daily_sketches = (
        read_orders(spark, data_dir)
        .groupBy("sale_date")
        .agg(count("*").alias("n_orders"), _product_sketch_agg())
    )
    sketches_by_level = daily_sketches.withColumn(
        "level", explode(lit(["day", "total"]))
    )
    # A placeholder row keeps the total in the report when there are no orders.
    return (
        union_by_name(sketches_by_level, labels(spark, "level", ["total"]))
        .groupBy(
            "level", when(col("level") == "day", col("sale_date")).alias("sale_date")
        )
        .agg(sum_or_zero("n_orders").alias("n_orders"), _union_estimate())
    )


def daily_seller_sketches(orders: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of the ``products`` sold per seller and day."""
    valid_orders = orders.filter(all_not_null("seller_id", "sale_date", "product_id"))
    return valid_orders.groupBy("seller_id", "sale_date").agg(_product_sketch_agg())


def weekly_seller_products(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to active days and estimated distinct products per seller and week."""
    return sketches.groupBy(
        "seller_id", week_start("sale_date").alias("week_start")
    ).agg(count("*").cast("int").alias("n_days"), _union_estimate())


def approx_weekly_seller_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily product sketches per seller and use them to estimate weekly distinct counts."""
    sketches = daily_seller_sketches(read_orders(spark, data_dir))
    sketch_dir = resolve_output_folder(spark, output_dir, "seller-sketches")
    return weekly_seller_products(write_table(sketches, sketch_dir))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find products with at least ``min_share`` of the orders, without counting every product.

    Every such product is reported, and none below 80% of that share. A frequent-items
    sketch that tracks m items has a count error below 3/m of all rows, which here is 5% of
    ``min_share``.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0001 and 1")
    n_reported = math.ceil(1.25 / min_share)
    n_tracked = math.ceil(60 / min_share)
    frequent_items = call_function(
        "approx_top_k", col("product_id"), lit(n_reported), lit(n_tracked)
    )
    return (
        read_orders(spark, data_dir)
        .filter(all_not_null("product_id"))
        .agg(frequent_items.alias("frequent"), count("*").alias("n_rows"))
        .select(inline("frequent").alias("product_id", "est_orders"), "n_rows")
        .filter(col("est_orders") >= col("n_rows") * (0.9 * min_share))
        .drop("n_rows")
    )


def approx_revenue_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order revenue for each seller.

    Each estimate is one of the seller's n revenues, with a rank error of at most n / ``accuracy``.
    """
    orders = read_orders(spark, data_dir, tagged=True).filter(
        all_not_null("num_pieces_sold")
    )
    priced = lookup_join(orders, read_prices(spark, data_dir), "product_id")
    estimates = sketched_percentiles(
        priced.withColumn("revenue", revenue()),
        "seller_id",
        "revenue",
        (50, 90, 99),
        accuracy,
    )
    return estimates.withColumnRenamed("n_values", "n_orders")


def _product_sketch_agg() -> Column:
    return hll_sketch_agg("product_id", HLL_LOG2_REGISTERS).alias("products")


def _union_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("products", True)).alias("est_products")
