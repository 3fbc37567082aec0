"""Streaming detection of duplicate bills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.predicates import build_range_filter
from evenkeel.reports.bills import duplicate_digests, resolve_fingerprints
from evenkeel.sources.streams import order_stream
from evenkeel.sources.tables import read_orders
from evenkeel.sources.workspace import resolve_output_folder
from evenkeel.streaming.base import AggregatingJob

_DUPLICATES_SCHEMA = "hashed_bill string, cnt bigint"


class DuplicateBills(AggregatingJob):
    """Track bill fingerprints that occur more than once, with no time limit.

    The state holds only a digest, a count and an order id per fingerprint, never the bill text.
    The text is looked up by that id in the orders table of ``data_dir``, and only for duplicates.
    """

    def __init__(self, spark: SparkSession, output_dir: str, data_dir: str):
        super().__init__(spark, output_dir)
        self._table = self.open_table(
            self.table_path, _DUPLICATES_SCHEMA, "hashed_bill", combine=_latest_counts
        )
        self._data_dir = data_dir

    def transform(self, stream: DataFrame) -> DataFrame:
        return duplicate_digests(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = read_orders(self.spark, self._data_dir).filter(
            build_range_filter(batch_df, "order_id")
        )
        self._table.merge(resolve_fingerprints(batch_df, orders))

    def result(self) -> DataFrame:
        return self._table.read()


def stream_duplicate_bills(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fingerprint incoming bills and incrementally update the table of duplicates."""
    job = DuplicateBills(
        spark, resolve_output_folder(spark, output_dir, "duplicate-bills"), data_dir
    )
    return job.catch_up(order_stream(spark, data_dir))


def _latest_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hashed_bill").agg(F.max("cnt").alias("cnt"))
