"""Skew and fan-out profiles for choosing a join key or a file layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, isnotnull, isnull, least, lit, when

from evenkeel.functions.measures import safe_divide, sum_or_zero
from evenkeel.operators.joins import union_by_name
from evenkeel.operators.quantiles import with_cumulative_counts, percentile_of
from evenkeel.operators.skew import HOT_KEY_COUNT
from evenkeel.sources.tables import labels, read_orders, read_product_updates

CANDIDATE_KEYS = ("order_id", "product_id", "seller_id", "sale_date")


def profile_keys(
    df: DataFrame, columns: Sequence[str], top_k: int = HOT_KEY_COUNT
) -> DataFrame:
    """Compute exact skew statistics for each of ``columns``, scanning each column once.

    Per-value row counts are aggregated into a frequency histogram. A table of n rows has fewer
    than sqrt(2n) distinct frequencies, so the median does not require a large sort.
    """
    # Placeholder rows keep every column in the report when the table is empty.
    placeholders = labels(df.sparkSession, "column_name", columns)
    histogram = union_by_name(
        *(_key_frequency_histogram(df, col) for col in columns), placeholders
    )

    n_rows = F.col("n_rows")
    n_values = F.col("n_values")
    n_more_frequent = F.col("grand_total") - F.col("running_total")
    n_in_top_k = least(n_values, greatest(top_k - n_more_frequent, lit(0)))
    total_rows = F.sum(n_rows * n_values) + sum_or_zero("n_null")
    return (
        with_cumulative_counts(histogram, "column_name", "n_rows", "n_values")
        .groupBy("column_name")
        .agg(
            sum_or_zero("n_null").alias("n_null"),
            sum_or_zero(n_values).alias("n_distinct"),
            F.max(n_rows).alias("max_rows"),
            percentile_of("n_rows", 50).alias("median_rows"),
            safe_divide(F.sum(n_rows * n_in_top_k), total_rows).alias(
                f"top{top_k}_share"
            ),
        )
    )


def key_skew_profile(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CANDIDATE_KEYS
) -> DataFrame:
    """Profile the skew of each candidate join or partition key in the orders table."""
    return profile_keys(read_orders(spark, data_dir), columns)


def join_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-product fan-out of joining orders to product updates."""
    orders = (
        read_orders(spark, data_dir)
        .groupBy("product_id")
        .agg(count("*").alias("n_orders"))
    )
    updates = (
        read_product_updates(spark, data_dir)
        .groupBy("product_id")
        .agg(count("*").alias("n_updates"))
    )
    fanout = orders.join(updates, "product_id").withColumn(
        "n_pairs", F.col("n_orders") * F.col("n_updates")
    )
    total_pairs = fanout.agg(F.sum(F.col("n_pairs").cast("decimal(38,0)"))).scalar()
    return fanout.withColumn("pair_share", safe_divide(F.col("n_pairs"), total_pairs))


def _key_frequency_histogram(df: DataFrame, column: str) -> DataFrame:
    """Count values (``n_values``) per frequency (``n_rows``), with a separate ``n_null`` row."""
    counts = df.groupBy(F.col(column).alias("value")).agg(count("*").alias("n"))
    return counts.groupBy(
        when(isnull("value"), F.col("n")).alias("n_null"),
        when(isnotnull("value"), F.col("n")).alias("n_rows"),
    ).agg(count("value").alias("n_values"), lit(column).alias("column_name"))
