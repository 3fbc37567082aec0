"""Build and publish all standard reports in one run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from evenkeel.operators.joins import union_by_name
from evenkeel.reports.bills import duplicate_fingerprints
from evenkeel.reports.overview import distinct_products_per_day, summarise_sales
from evenkeel.reports.revenue import average_revenue
from evenkeel.reports.standings import label_sellers
from evenkeel.reports.targets import target_shares
from evenkeel.sources.schemas import PRODUCT, SALE, SELLER
from evenkeel.sources.tables import read_table, write_table
from evenkeel.sources.workspace import resolve_output_folder

_OVERVIEW_METRICS = [
    "n_orders",
    "n_sellers",
    "n_products",
    "n_products_sold",
    "top_product_orders",
]

# Maps report-specific column names to the schema of the combined output.
_COLUMN_ALIASES = {
    "distinct_products_sold": "value",
    "avg_revenue": "value",
    "avg_ratio": "value",
    "cnt": "value",
    "type": "label",
    "hashed_bill": "label",
}


def publish_reports(
    spark: SparkSession,
    orders_path: str,
    products_path: str,
    sellers_path: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Write the six report tables to ``output_dir`` and return them keyed by name.

    Each table is fully overwritten, so rerun to recover from an interrupted run.
    """
    orders = read_table(spark, orders_path, SALE)
    products = read_table(spark, products_path, PRODUCT)
    sellers = read_table(spark, sellers_path, SELLER)
    reports = {
        "sales_overview": summarise_sales(orders, sellers, products),
        "daily_distinct_products": distinct_products_per_day(orders),
        "avg_order_revenue": average_revenue(orders, products),
        "seller_target_share": target_shares(orders, sellers),
        "seller_standings": label_sellers(orders),
        "duplicate_bills": duplicate_fingerprints(orders),
    }
    return {
        name: write_table(df, f"{output_dir}/{name}") for name, df in reports.items()
    }


def publish_sales_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    orders_path: str | None = None,
    products_path: str | None = None,
    sellers_path: str | None = None,
) -> DataFrame:
    """Write the six standard reports as separate tables and return their union.

    Input tables are read from ``data_dir`` unless their paths are given explicitly.
    """
    reports = publish_reports(
        spark,
        orders_path or f"{data_dir}/sales_orders.parquet",
        products_path or f"{data_dir}/products.parquet",
        sellers_path or f"{data_dir}/sellers.parquet",
        resolve_output_folder(spark, output_dir, "reports"),
    )
    overview = reports["sales_overview"]
    metrics = overview.unpivot("top_product_id", _OVERVIEW_METRICS, "label", "value")
    top_product = when(col("label") == "top_product_orders", col("top_product_id"))
    reports["sales_overview"] = metrics.withColumn("product_id", top_product)
    aligned_reports = (
        df.withColumnsRenamed(_COLUMN_ALIASES).withColumn("report", lit(name))
        for name, df in reports.items()
    )
    return union_by_name(*aligned_reports).select(
        "report",
        "sale_date",
        "product_id",
        "seller_id",
        "label",
        col("value").cast("double"),
    )
