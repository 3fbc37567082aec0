"""Streaming ingest of sales CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from evenkeel.sources.schemas import SALE, SALES_EXPORT, to_string_schema
from evenkeel.sources.streams import DEFAULT_BATCH_BYTES, export_stream
from evenkeel.sources.tables import read_table_or_empty
from evenkeel.sources.workspace import resolve_output_folder
from evenkeel.streaming.base import StreamJob


class SalesIngest(StreamJob):
    """Write an all-string Parquet table. The file sink's commit log ensures exactly-once output."""

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", self.table_path)

    def result(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.table_path, to_string_schema(SALE))


def stream_sales_csv_ingest(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    line_sep: str | None = None,
) -> DataFrame:
    """Append new files from the ``sales.csv`` directory to a Parquet table."""
    stream = export_stream(spark, export_dir, SALES_EXPORT, batch_bytes, line_sep)
    return SalesIngest(
        spark, resolve_output_folder(spark, output_dir, "sales-ingest")
    ).catch_up(stream)
