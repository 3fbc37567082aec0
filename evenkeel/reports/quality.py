"""Data quality checks for orders that other reports would drop, double-count or misreport."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from evenkeel.functions.fingerprint import text_digest
from evenkeel.functions.measures import load_delay_days, safe_divide, sum_or_zero
from evenkeel.functions.predicates import all_not_null, is_blank
from evenkeel.operators.joins import lookup_join, union_by_name
from evenkeel.operators.quantiles import with_cumulative_counts, percentile_of
from evenkeel.plans.lineage import materialize
from evenkeel.sources.schemas import SALE
from evenkeel.sources.tables import read_orders, read_products, read_sellers


def order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of order rows that violate each data quality rule.

    A row can violate multiple rules. For each order id, all rows but one count as duplicates.
    """
    orders = read_orders(spark, data_dir)
    row_rules = {
        "null_product": isnull("product_id"),
        "null_seller": isnull("seller_id"),
        "null_date": isnull("sale_date"),
        "null_pieces": isnull("num_pieces_sold"),
        "missing_bill": is_blank(col("bill_raw_text")),
        "nonpositive_pieces": col("num_pieces_sold") <= 0,
        "dated_after_load": load_delay_days() < 0,
    }
    unknown_products = _find_orphan_keys(
        orders, read_products(spark, data_dir), "product_id"
    )
    unknown_sellers = _find_orphan_keys(
        orders, read_sellers(spark, data_dir), "seller_id"
    )
    # Each single-row aggregate scans only the columns it needs; the union runs them in parallel.
    rule_counts = union_by_name(
        orders.agg(
            count("*").alias("table_rows"),
            *(
                count_if(is_violated).alias(rule)
                for rule, is_violated in row_rules.items()
            ),
        ),
        unknown_products.agg(F.sum("n_orders").alias("unknown_product")),
        unknown_sellers.agg(F.sum("n_orders").alias("unknown_seller")),
        orders.agg(
            (count("*") - count_distinct("order_id")).alias("repeated_order_id")
        ),
    )
    return (
        rule_counts.agg(
            *(sum_or_zero(name).alias(name) for name in rule_counts.columns)
        )
        .unpivot("table_rows", None, "rule", "n_rows")
        .select(
            "rule",
            "n_rows",
            safe_divide(col("n_rows"), col("table_rows")).alias("share"),
        )
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and seller ids referenced by orders but missing from their dimension table."""
    orders = read_orders(spark, data_dir)

    def find_orphans(dimension_name: str, dimension: DataFrame) -> DataFrame:
        orphans = _find_orphan_keys(orders, dimension, f"{dimension_name}_id")
        return orphans.select(lit(dimension_name).alias("dimension"), "*")

    return find_orphans("product", read_products(spark, data_dir)).unionByName(
        find_orphans("seller", read_sellers(spark, data_dir))
    )


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog products that have no orders."""
    sold_ids = read_orders(spark, data_dir).select("product_id").distinct()
    return read_products(spark, data_dir).join(sold_ids, "product_id", "left_anti")


def conflicting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order ids with conflicting records, along with the columns that differ.

    The few duplicate ids are found first by scanning just the id column, and only their rows
    are compared.
    """
    orders = read_orders(spark, data_dir, tagged=True)
    duplicates = materialize(
        orders.groupBy("order_id")
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    hashed = orders.withColumn("bill_raw_text", text_digest(col("bill_raw_text")))
    versions = (
        lookup_join(hashed, duplicates, "order_id")
        .select(*SALE.names, "n_rows")
        .distinct()
    )
    value_cols = [name for name in SALE.names if name != "order_id"]
    diff_cols = concat_ws(
        ",", *(when(_has_multiple_values(name), name) for name in value_cols)
    )
    return (
        versions.groupBy("order_id", "n_rows")
        .agg(count("*").alias("n_versions"), diff_cols.alias("changed_columns"))
        .filter(col("n_versions") > 1)
    )


def order_size_outliers(
    spark: SparkSession, data_dir: str, min_orders: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return orders whose quantity exceeds ``Q3 + iqr_multiplier * IQR`` for their product.

    Only positive quantities are considered, for products with at least ``min_orders`` such orders.
    """
    quantity_col = "num_pieces_sold"
    sales = read_orders(spark, data_dir, tagged=True).filter(
        all_not_null("product_id") & (col(quantity_col) > 0)
    )
    histogram = sales.groupBy("product_id", quantity_col).agg(
        count("*").alias("n_orders")
    )
    quartiles = (
        with_cumulative_counts(histogram, "product_id", quantity_col, "n_orders")
        .filter(col("grand_total") >= min_orders)
        .groupBy("product_id")
        .agg(
            percentile_of(quantity_col, 25).alias("q1"),
            percentile_of(quantity_col, 75).alias("q3"),
            F.max(quantity_col).alias("largest"),
        )
    )
    upper_fence = col("q3") + (col("q3") - col("q1")).cast("long") * iqr_multiplier
    products_with_outliers = materialize(quartiles.filter(col("largest") > upper_fence))
    return (
        lookup_join(sales, products_with_outliers, "product_id")
        .filter(col(quantity_col) > upper_fence)
        .select("order_id", "product_id", quantity_col, "q1", "q3")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay in days from sale to load, to determine when daily metrics are final.

    Returns one row per delay, which is negative for future-dated orders. ``cumulative_share`` is
    the fraction of all dated orders loaded within that delay.
    """
    n_orders = count("*")
    # Only one row per delay value remains, so an unpartitioned window is safe.
    cumulative_orders = F.sum(n_orders).over(Window.orderBy("delay_days"))
    cumulative_share = safe_divide(
        cumulative_orders, F.sum(n_orders).over(Window.partitionBy())
    )
    return (
        read_orders(spark, data_dir)
        .filter(all_not_null("sale_date"))
        .select(load_delay_days().alias("delay_days"))
        .groupBy("delay_days")
        .agg(n_orders.alias("n_orders"), cumulative_share.alias("cumulative_share"))
    )


def _find_orphan_keys(orders: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    key_stats = (
        orders.filter(all_not_null(key))
        .groupBy(key)
        .agg(
            count("*").alias("n_orders"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )
    return key_stats.join(dimension, key, "left_anti").withColumnRenamed(
        key, "missing_id"
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, treating null as a value."""
    mixes_null_and_value = count(column).between(1, count("*") - 1)
    return mixes_null_and_value | (F.min(column) != F.max(column))
