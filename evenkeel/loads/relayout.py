"""Rewrite the orders table clustered by product and report statistics on the output files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_distinct

from evenkeel.sources.layout import DEFAULT_FILE_COUNT, write_balanced, write_clustered
from evenkeel.sources.tables import read_orders
from evenkeel.sources.workspace import resolve_output_folder


def clustered_sales_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = DEFAULT_FILE_COUNT,
) -> DataFrame:
    """Write orders with each product in one file; return row, piece and file counts per product."""
    table_dir = resolve_output_folder(spark, output_dir, "clustered-sales")
    written = write_clustered(
        read_orders(spark, data_dir), table_dir, "product_id", max_files
    )
    return written.groupBy("product_id").agg(
        count("*").alias("n_rows"),
        F.sum("num_pieces_sold").alias("total_pieces"),
        count_distinct("_metadata.file_name").cast("int").alias("n_files"),
    )


def balanced_sales_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_files: int = DEFAULT_FILE_COUNT,
) -> DataFrame:
    """Write orders clustered by product in evenly sized files; return file stats per product."""
    table_dir = resolve_output_folder(spark, output_dir, "balanced-sales")
    orders = read_orders(spark, data_dir, tagged=True)
    written = write_balanced(orders, table_dir, "product_id", n_files)
    with_file_name = written.select("product_id", "_metadata.file_name")
    # Safe to broadcast: at most n_files rows.
    file_sizes = broadcast(
        with_file_name.groupBy("file_name").agg(count("*").alias("file_rows"))
    )
    return (
        with_file_name.groupBy("product_id", "file_name")
        .agg(count("*").alias("n_rows"))
        .join(file_sizes, "file_name")
        .groupBy("product_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").cast("int").alias("n_files"),
            F.max("file_rows").alias("largest_file_rows"),
        )
    )
