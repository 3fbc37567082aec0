"""Streaming order deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StructField, StructType

from evenkeel.functions.fingerprint import text_digest
from evenkeel.sources.schemas import SALE
from evenkeel.sources.streams import order_stream
from evenkeel.sources.workspace import resolve_output_folder
from evenkeel.streaming.base import UpdatingJob

_STORED_SCHEMA = StructType([*SALE.fields, StructField("bill_digest", BinaryType())])
_DEDUP_KEYS = [name for name in _STORED_SCHEMA.names if name != "bill_raw_text"]


class OrderDedup(UpdatingJob):
    """Deduplicate orders with no time limit. A corrected order is kept as a separate row.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a hot row to one task and keep
    every order in state indefinitely. Instead, each micro-batch is deduplicated map-side before the
    shuffle and checked against stored orders with nearby ids, reading only their bill digests.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._table = self.open_table(self.table_path, _STORED_SCHEMA, *_DEDUP_KEYS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = batch_df.select(*SALE.names).distinct()
        self._table.append_new(
            sales.withColumn("bill_digest", text_digest(col("bill_raw_text")))
        )

    def result(self) -> DataFrame:
        return self._table.read().select(*SALE.names)


def stream_order_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate orders from a stream with at-least-once delivery."""
    job = OrderDedup(spark, resolve_output_folder(spark, output_dir, "order-dedup"))
    return job.catch_up(order_stream(spark, data_dir))
