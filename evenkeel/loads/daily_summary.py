"""A summary per day and seller, refreshed incrementally with new and late-arriving orders."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, trunc

from evenkeel.functions.measures import load_delay_days
from evenkeel.functions.predicates import null_safe_isin
from evenkeel.loads.deliveries import DEFAULT_LOAD_STARTS, load_name, split_by_arrival
from evenkeel.plans.sizing import get_shuffle_partitions
from evenkeel.sources.tables import read_table_or_empty, read_orders, replace_partitions
from evenkeel.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

LATE_AFTER_DAYS = 3

_CONTRIBUTIONS_SCHEMA = (
    "month date, load_id string, sale_date date, seller_id bigint, product_id bigint, "
    "n_orders bigint, total_pieces bigint, n_late bigint, first_arrival date, last_arrival date"
)
_SUMMARY_SCHEMA = (
    "sale_date date, seller_id bigint, "
    "n_orders bigint, total_pieces bigint, n_products bigint, n_late bigint"
)


class DailySummary:
    """An incrementally maintained daily summary, backed by two Parquet tables.

    ``summary`` is partitioned by day. ``contributions`` holds partial aggregates, partitioned by
    month and load. They are kept per product because distinct counts are not additive across loads.

    Applying a load overwrites its own contributions and then the affected summary partitions.
    This is idempotent, so it is safe to retry after a partial failure.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._contributions_path = f"{path}/contributions"
        self._summary_path = f"{path}/summary"

    def apply(self, load: DataFrame, load_id: str) -> None:
        """Apply a load. ``load_id`` distinguishes a replay from a new load with identical rows."""
        days = {row.sale_date for row in load.select("sale_date").distinct().collect()}
        logger.info(
            "Load %s touches %d days of %s", load_id, len(days), self._summary_path
        )
        if days:
            self._store_contributions(load, load_id)
            self._summarise(days)

    def read(self) -> DataFrame:
        """Return one row per day and seller, including groups for null dates and sellers."""
        return read_table_or_empty(self._spark, self._summary_path, _SUMMARY_SCHEMA)

    def require_same_loads(self, load_starts: Sequence[date]) -> None:
        """Raise if ``load_starts`` moves ingested orders to another load, double counting them."""
        contributions = read_table_or_empty(
            self._spark, self._contributions_path, _CONTRIBUTIONS_SCHEMA
        )
        first_id, last_id = (
            load_name(col(f"{bound}_arrival"), load_starts)
            for bound in ("first", "last")
        )
        reassigned = contributions.filter(
            (first_id != contributions.load_id) | (last_id != contributions.load_id)
        )
        if conflict := reassigned.select("load_id").first():
            raise ValueError(
                f"load_starts would cut the stored load {conflict.load_id} differently"
            )

    def _store_contributions(self, load: DataFrame, load_id: str) -> None:
        contributions = load.groupBy("sale_date", "seller_id", "product_id").agg(
            count("*").alias("n_orders"),
            F.sum("num_pieces_sold").alias("total_pieces"),
            count_if(load_delay_days() >= LATE_AFTER_DAYS).alias("n_late"),
            F.min("loaded_at").cast("date").alias("first_arrival"),
            F.max("loaded_at").cast("date").alias("last_arrival"),
            trunc("sale_date", "month").alias("month"),
            lit(load_id).alias("load_id"),
        )
        sorted_contributions = contributions.sortWithinPartitions(
            "month", "load_id", "sale_date"
        )
        replace_partitions(
            sorted_contributions, self._contributions_path, "month", "load_id"
        )

    def _summarise(self, days: set[date | None]) -> None:
        months = {day and day.replace(day=1) for day in days}
        summary = (
            read_table_or_empty(
                self._spark, self._contributions_path, _CONTRIBUTIONS_SCHEMA
            )
            .filter(null_safe_isin("month", months) & null_safe_isin("sale_date", days))
            .groupBy("sale_date", "seller_id")
            .agg(
                F.sum("n_orders").alias("n_orders"),
                F.sum("total_pieces").alias("total_pieces"),
                count_distinct("product_id").alias("n_products"),
                F.sum("n_late").alias("n_late"),
            )
        )
        repartitioned = summary.repartition(
            min(len(days), get_shuffle_partitions(self._spark)), "sale_date"
        )
        replace_partitions(repartitioned, self._summary_path, "sale_date")


def daily_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_starts: Sequence[date] = DEFAULT_LOAD_STARTS,
) -> DataFrame:
    """Refresh the daily seller summary one load at a time, overwriting only affected partitions.

    A load is identified by its start date. To resume in an existing ``output_dir``, keep the
    previous ``load_starts`` and append later ones. Dates that overlap a stored load are rejected.
    """
    summary = DailySummary(
        spark, resolve_output_folder(spark, output_dir, "daily-summary")
    )
    summary.require_same_loads(load_starts)
    for load_id, load in split_by_arrival(
        read_orders(spark, data_dir), load_starts
    ).items():
        summary.apply(load, load_id)
    return summary.read()
