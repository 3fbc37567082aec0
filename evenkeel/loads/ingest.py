"""Ingest CSV exports into Parquet tables with string columns and report on those tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import DoubleType

from evenkeel.functions.measures import safe_divide
from evenkeel.functions.parsing import parse_text
from evenkeel.sources.csv_files import read_export
from evenkeel.sources.layout import Layout, write_with_layout
from evenkeel.sources.schemas import (
    PRODUCTS_EXPORT,
    SALES_EXPORT,
    SELLERS_EXPORT,
    Export,
)
from evenkeel.sources.tables import write_table
from evenkeel.sources.workspace import resolve_output_folder


def ingest_export(
    spark: SparkSession,
    export: Export,
    export_dir: str,
    output_dir: str | None = None,
    layout: Layout = Layout.CLUSTERED,
    line_end: str | None = None,
    n_files: int | None = None,
    **options: str,
) -> DataFrame:
    """Overwrite the export's table under ``output_dir`` with its well-formed CSV records.

    All values, including invalid ones, stay as raw strings so nothing is lost before inspection.
    ``options`` are passed to the Parquet writer.
    """
    df = read_export(spark, export.csv_path(export_dir), export.schema, line_end)
    path = export.table_path(resolve_output_folder(spark, output_dir, "ingest"))
    if export.cluster_by:
        return write_with_layout(
            df, path, export.cluster_by, layout, n_files, **options
        )
    return write_table(df, path, **options)


def ingest_products_csv(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Load ``products.csv`` into ``products_parquet``, dropping malformed lines."""
    return ingest_export(
        spark, PRODUCTS_EXPORT, export_dir, output_dir, line_end=line_end
    )


def ingest_sellers_csv(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Load ``sellers.csv`` into ``sellers_parquet``, dropping malformed lines."""
    return ingest_export(
        spark, SELLERS_EXPORT, export_dir, output_dir, line_end=line_end
    )


def ingest_sales_csv(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    layout: Layout = Layout.CLUSTERED,
    line_end: str | None = None,
) -> DataFrame:
    """Load ``sales.csv`` into ``sales_parquet``, clustered by product, dropping malformed lines.

    By default each product is written to a single file, with at most 200 files in total. Use the
    balanced layout when the hottest product has too many rows for a single write task.
    """
    return ingest_export(spark, SALES_EXPORT, export_dir, output_dir, layout, line_end)


def sales_report_from_csv(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    layout: Layout = Layout.CLUSTERED,
    line_end: str | None = None,
) -> DataFrame:
    """Ingest all three exports, then compute summary metrics from the resulting tables.

    Each table is fully overwritten, so rerun to recover from an interrupted run.
    """
    data_dir = resolve_output_folder(spark, output_dir, "ingest")
    return compute_summary_metrics(
        ingest_sales_csv(spark, export_dir, data_dir, layout, line_end),
        ingest_products_csv(spark, export_dir, data_dir, line_end),
        ingest_sellers_csv(spark, export_dir, data_dir, line_end),
    )


def compute_summary_metrics(
    sales: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return one row of counts, average revenue and average target share from all-string tables.

    IDs are compared as exact strings. Lookup tables are not deduplicated, so an ID that appears
    twice matches twice.
    """
    inverse_target = safe_divide(lit(1), _parse_double("daily_target"))
    counts = sales.agg(
        count("*").alias("n_orders"),
        count_distinct("product_id").alias("n_products_sold"),
    )
    return counts.select(
        "n_orders",
        products.agg(count("*")).scalar().alias("n_products"),
        sellers.agg(count("*")).scalar().alias("n_sellers"),
        "n_products_sold",
        _mean_scaled_pieces(
            _parse_double("price"), sales, products, "product_id"
        ).alias("avg_revenue"),
        _mean_scaled_pieces(inverse_target, sales, sellers, "seller_id").alias(
            "avg_ratio"
        ),
    )


def _parse_double(column: str) -> Column:
    return parse_text(col(column), DoubleType())


def _mean_scaled_pieces(
    factor: Column, sales: DataFrame, dimension: DataFrame, key: str
) -> Column:
    """Return the mean of pieces sold times ``factor`` over the inner join on ``key``.

    Both sides are pre-aggregated to avoid a row-level join: for each key, the sum over the joined
    rows equals the product of the two sides' sums.
    """
    pieces = _parse_double("num_pieces_sold")
    sales_totals = sales.groupBy(key).agg(
        F.sum(pieces).alias("pieces"), count(pieces).alias("n_sold")
    )
    factor_totals = dimension.groupBy(key).agg(
        F.sum(factor).alias("factors"), count(factor).alias("n_listed")
    )
    total = F.sum(col("pieces") * col("factors"))
    n_pairs = F.sum(col("n_sold").cast("double") * col("n_listed"))
    return (
        sales_totals.join(factor_totals, key).agg(safe_divide(total, n_pairs)).scalar()
    )
