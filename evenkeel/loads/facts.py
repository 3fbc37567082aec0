"""The denormalized order fact table used by reporting tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.functions.measures import safe_divide, revenue
from evenkeel.operators.joins import lookup_join
from evenkeel.sources.tables import (
    read_orders,
    read_products,
    read_sellers,
    write_table,
)
from evenkeel.sources.workspace import resolve_output_folder


def enrich_orders(
    orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Enrich each order with product and seller names, revenue and share of the daily target."""
    # The products join may shuffle, so run it first while the rows are still narrow.
    with_product = lookup_join(orders, products, "product_id", "left")
    return lookup_join(
        with_product, sellers, "seller_id", "left", count_keys_in=orders
    ).select(
        "order_id",
        "sale_date",
        "product_id",
        "product_name",
        "seller_id",
        "seller_name",
        "num_pieces_sold",
        revenue().alias("revenue"),
        safe_divide(col("num_pieces_sold"), col("daily_target")).alias("target_share"),
    )


def order_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order fact table, with product, seller, revenue and target share columns.

    All orders are kept. Columns derived from an unmatched product or seller are null.
    """
    facts = enrich_orders(
        read_orders(spark, data_dir, tagged=True),
        read_products(spark, data_dir),
        read_sellers(spark, data_dir),
    )
    return write_table(facts, resolve_output_folder(spark, output_dir, "order-facts"))
