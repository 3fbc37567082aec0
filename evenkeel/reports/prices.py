"""Price history built from the product catalog and its change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from evenkeel.functions.measures import revenue
from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.history import as_of_join, build_validity_periods
from evenkeel.operators.ranking import greatest_per_key
from evenkeel.sources.tables import read_orders, read_product_updates, read_products


def price_changes(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``is_listed`` and ``price`` per product and ``valid_from`` (null for catalog rows).

    Updates are deduplicated per product and date, keeping the highest ``update_id``. Updates
    with a null ``product_id`` or ``valid_from`` are ignored.
    """
    is_listed = ~coalesce("is_removed", lit(False))
    valid = updates.filter(all_not_null("product_id", "valid_from")).select(
        "product_id",
        "valid_from",
        "update_id",
        is_listed.alias("is_listed"),
        when(is_listed, col("price")).alias("price"),
    )
    latest = greatest_per_key(valid, ["product_id", "valid_from"], ["update_id"]).drop(
        "update_id"
    )
    initial_prices = products.select(
        "product_id", lit(True).alias("is_listed"), "price"
    )
    return latest.unionByName(initial_prices, allowMissingColumns=True)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each product's listed prices (SCD Type 2).

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; a null bound is open-ended.
    """
    return _price_periods(spark, data_dir).filter("is_listed").drop("is_listed")


def revenue_at_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the price as of its sale date and the resulting revenue.

    The price is null if the sale date is null or the product was not listed on that date.
    """
    changes = price_changes(
        read_products(spark, data_dir), read_product_updates(spark, data_dir)
    )
    orders = read_orders(spark, data_dir, tagged=True)
    priced = as_of_join(
        orders, changes.drop("is_listed"), "product_id", "sale_date", "valid_from"
    )
    return priced.select(
        "order_id", "product_id", "sale_date", "price", revenue().alias("revenue")
    )


def price_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, quantity and revenue per price period with sales, to assess price changes.

    Orders are pre-aggregated by product and date before the as-of join. Orders with a null sale
    date, or placed while the product was not listed, are excluded.
    """
    daily_sales = (
        read_orders(spark, data_dir)
        .filter(all_not_null("product_id", "sale_date"))
        .groupBy("product_id", "sale_date")
        .agg(
            count("*").alias("n_orders"), F.sum("num_pieces_sold").alias("total_pieces")
        )
    )
    periods = _price_periods(spark, data_dir).withColumn("start", col("valid_from"))
    return (
        as_of_join(daily_sales, periods, "product_id", "sale_date", "start")
        .filter("is_listed")
        .groupBy("product_id", "valid_from", "valid_to", "price")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.sum("total_pieces").alias("total_pieces"),
        )
        .withColumn("revenue", revenue("total_pieces"))
    )


def _price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = price_changes(
        read_products(spark, data_dir), read_product_updates(spark, data_dir)
    )
    return build_validity_periods(
        changes, "product_id", "valid_from", ["is_listed", "price"], "valid_to"
    )
