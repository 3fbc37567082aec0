"""Export orders as CSV for downstream systems."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from evenkeel.loads.deliveries import split_by_arrival
from evenkeel.sources.csv_files import read_written_csv, write_csv
from evenkeel.sources.schemas import SALE
from evenkeel.sources.tables import read_orders
from evenkeel.sources.workspace import resolve_output_folder

DEFAULT_DELIVERY_STARTS = (date(2024, 3, 11),)


def export_sales_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_starts: Sequence[date] = DEFAULT_DELIVERY_STARTS,
) -> DataFrame:
    """Export orders as CSV. The first load overwrites the output and later loads are appended."""
    export_dir = resolve_output_folder(spark, output_dir, "sales-export")
    first_load, *later_loads = split_by_arrival(
        read_orders(spark, data_dir), delivery_starts
    ).values()
    write_csv(first_load.select(*SALE.names), export_dir, "overwrite")
    for load in later_loads:
        write_csv(load.select(*SALE.names), export_dir, "append")
    return read_written_csv(spark, export_dir, SALE)
