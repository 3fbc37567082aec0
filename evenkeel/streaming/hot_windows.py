"""Streaming detection of hot products over sliding windows.

Arrival time is bucketed into slots numbered from the Unix epoch; a window spans consecutive slots.
Each order is counted once, in its slot, rather than once per overlapping window.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    hour,
    isnull,
    lit,
    sequence,
    timestamp_add,
    unix_date,
    when,
)

from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.joins import lookup_join, union_by_name
from evenkeel.plans.lineage import materialized
from evenkeel.sources.streams import order_stream
from evenkeel.sources.workspace import resolve_output_folder
from evenkeel.streaming.base import UpdatingJob

# 24-hour windows that slide every 6 hours.
SLOT_HOURS = 6
SLOTS_PER_WINDOW = 4

# Minimum order count and share of a window's orders for a product to be considered hot.
MIN_ORDERS = 3
MIN_PERCENT = 2

_SLOT_PRODUCT_KEYS = ("slot", "product_id")
_COUNTS_SCHEMA = "slot bigint, product_id bigint, n_orders bigint"
_HOT_PRODUCTS_SCHEMA = "window_start timestamp_ntz, product_id bigint, n_orders bigint, window_orders bigint"


class HotProducts(UpdatingJob):
    """Track the hot products in each sliding window.

    Windows never close, so a windowed streaming aggregation would keep every product of every
    window in state. Counts are stored in a table instead, where old slots add no per-batch cost.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._counts = self.open_table(
            f"{output_dir}/counts",
            _COUNTS_SCHEMA,
            *_SLOT_PRODUCT_KEYS,
            combine=lambda df: _sum_orders_by(df, *_SLOT_PRODUCT_KEYS),
        )
        self._table = self.open_table(
            self.table_path,
            _HOT_PRODUCTS_SCHEMA,
            "window_start",
            combine=_latest_hot_counts,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_not_null("product_id")).select(
            _slot(col("loaded_at")).alias("slot"),
            "product_id",
            lit(1).alias("n_orders"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        min_slot, max_slot = batch_df.agg(F.min("slot"), F.max("slot")).first()
        if min_slot is None:
            return
        self._counts.merge(batch_df, batch_id)

        overlap = SLOTS_PER_WINDOW - 1
        slot_counts = self._counts.read().filter(
            col("slot").between(min_slot - overlap, max_slot + overlap)
        )
        with (
            materialized(_sum_orders_by(slot_counts, "slot")) as totals,
            materialized(_find_hot_candidates(slot_counts, totals)) as candidates,
        ):
            counts = union_by_name(
                lookup_join(slot_counts, candidates, "product_id"), totals
            )
            self._table.merge(_sum_into_windows(counts, min_slot - overlap, max_slot))

    def result(self) -> DataFrame:
        return self._table.read().filter(all_not_null("product_id"))


def stream_hot_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the hot products for each 24-hour sliding window."""
    job = HotProducts(spark, resolve_output_folder(spark, output_dir, "hot-products"))
    return job.catch_up(order_stream(spark, data_dir))


def _find_hot_candidates(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Return products that meet the minimum share in at least one slot.

    A product cannot meet the share over a window without meeting it in one of that window's slots.
    """
    with_totals = lookup_join(counts, totals.toDF("slot", "slot_orders"), "slot")
    return (
        with_totals.filter(_meets_min_share("slot_orders"))
        .select("product_id")
        .distinct()
    )


def _sum_into_windows(counts: DataFrame, min_slot: int, max_slot: int) -> DataFrame:
    """Sum counts for windows starting in the slot range. A null product marks the window total."""
    start_slots = sequence(col("slot") - (SLOTS_PER_WINDOW - 1), "slot")
    exploded = counts.withColumn("start", explode(start_slots))
    window_counts = _sum_orders_by(
        exploded.filter(col("start").between(min_slot, max_slot)), "start", "product_id"
    )
    return window_counts.filter(col("n_orders") >= MIN_ORDERS).select(
        _slot_start(col("start")).alias("window_start"),
        "product_id",
        "n_orders",
        when(isnull("product_id"), col("n_orders")).alias("window_orders"),
    )


def _latest_hot_counts(counts: DataFrame) -> DataFrame:
    """Return the latest hot product counts and window totals. Counts only grow, so take the max."""
    window_orders = F.max(F.max("window_orders")).over(
        Window.partitionBy("window_start")
    )
    latest = counts.groupBy("window_start", "product_id").agg(
        F.max("n_orders").alias("n_orders"), window_orders.alias("window_orders")
    )
    return latest.filter(_meets_min_share("window_orders"))


def _sum_orders_by(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n_orders").alias("n_orders"))


def _meets_min_share(total_col: str) -> Column:
    return col("n_orders") * 100 >= col(total_col) * MIN_PERCENT


def _slot(timestamp: Column) -> Column:
    return floor(
        (unix_date(timestamp.cast("date")) * 24 + hour(timestamp)) / SLOT_HOURS
    )


def _slot_start(slot: Column) -> Column:
    return timestamp_add(
        "HOUR", slot * SLOT_HOURS, lit("1970-01-01").cast("timestamp_ntz")
    )
