"""Per-product running totals for each order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lag,
    spark_partition_id,
    struct,
    zeroifnull,
)

from evenkeel.functions.measures import sum_or_zero
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import materialize
from evenkeel.sources.tables import read_orders

_SORT_KEYS = ("product_id", "loaded_at", "order_id")


def order_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its product's running order count, quantity and previous load time.

    Rows are ordered by ``loaded_at``, then ``order_id`` within each product; null product IDs form
    one group. Tied rows are all counted and get the same values. Null quantities count as 0.
    """
    orders = read_orders(spark, data_dir, tagged=True)
    increments = orders.groupBy(*_SORT_KEYS).agg(
        count("*").alias("n_orders"), sum_or_zero("num_pieces_sold").alias("pieces")
    )
    # A struct join key is null-safe, so rows with a null product ID still match.
    totals = lookup_join(
        orders.withColumn("step", struct(*_SORT_KEYS)),
        _compute_running_totals(increments),
        "step",
    )
    return totals.select(
        *("order_id", "product_id", "loaded_at", "num_pieces_sold"),
        *("orders_so_far", "pieces_so_far", "previous_loaded_at"),
    )


def _compute_running_totals(increments: DataFrame) -> DataFrame:
    """Compute running totals per ``step``, splitting hot products across even range partitions."""
    partitioned = increments.repartitionByRange(*_SORT_KEYS).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    join_key = struct("range", "product_id").alias("stretch")
    offset_window = (
        Window.partitionBy("product_id")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy("range", "product_id").agg(
        F.sum(F.sum("n_orders")).over(offset_window).alias("orders_before"),
        F.sum(F.sum("pieces")).over(offset_window).alias("pieces_before"),
        F.max(F.max("loaded_at")).over(offset_window).alias("loaded_before"),
    )
    # Only a partition's first product can have rows in earlier partitions, so the broadcast has
    # at most one row per shuffle partition.
    offsets = offsets.filter(offsets.orders_before > 0).select(
        join_key, *offsets.columns[2:]
    )
    window = Window.partitionBy("range", "product_id").orderBy("loaded_at", "order_id")
    previous_loaded_at = coalesce(lag("loaded_at").over(window), "loaded_before")
    return (
        partitioned.select("*", join_key)
        .join(broadcast(offsets), "stretch", "left")
        .select(
            struct(*_SORT_KEYS).alias("step"),
            (F.sum("n_orders").over(window) + zeroifnull("orders_before")).alias(
                "orders_so_far"
            ),
            (F.sum("pieces").over(window) + zeroifnull("pieces_before")).alias(
                "pieces_so_far"
            ),
            previous_loaded_at.alias("previous_loaded_at"),
        )
    )
