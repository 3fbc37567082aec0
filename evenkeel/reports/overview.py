"""Summary metrics and distinct product counts. Each row counts as one order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    greatest,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from evenkeel.functions.measures import sum_or_zero
from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.skew import most_frequent_keys
from evenkeel.sources.tables import read_orders, read_products, read_sellers


def summarise_sales(
    orders: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the ``sales_overview`` row in a single pass over the orders."""
    counts = orders.groupBy("product_id").agg(count("*").alias("cnt"))
    top_product = F.min(struct(-col("cnt"), isnull("product_id"), "product_id", "cnt"))
    totals = counts.agg(
        sum_or_zero("cnt").alias("n_orders"),
        count("product_id").alias("n_products_sold"),
        top_product.alias("top"),
    )
    return totals.select(
        "n_orders",
        sellers.agg(count("*")).scalar().alias("n_sellers"),
        products.agg(count("*")).scalar().alias("n_products"),
        "n_products_sold",
        col("top.product_id").alias("top_product_id"),
        col("top.cnt").alias("top_product_orders"),
    )


def distinct_products_per_day(orders: DataFrame) -> DataFrame:
    """Count ``distinct_products_sold`` per day.

    With partial aggregation, each task shuffles a hot product only once per sale date.
    """
    return (
        orders.groupBy("sale_date")
        .agg(count_distinct("product_id").alias("distinct_products_sold"))
        .orderBy(desc("distinct_products_sold"), "sale_date")
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the order, seller and product tables."""

    def count_rows(table_name: str, df: DataFrame) -> DataFrame:
        return df.agg(lit(table_name).alias("table_name"), count("*").alias("n_rows"))

    return (
        count_rows("sales_orders", read_orders(spark, data_dir))
        .unionByName(count_rows("sellers", read_sellers(spark, data_dir)))
        .unionByName(count_rows("products", read_products(spark, data_dir)))
    )


def distinct_products_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products ordered, including those missing from the catalog."""
    return read_orders(spark, data_dir).agg(
        count_distinct("product_id").alias("n_products")
    )


def top_products(spark: SparkSession, data_dir: str, top_k: int = 1) -> DataFrame:
    """Return the ``top_k`` most ordered products, with their order count as ``cnt``."""
    return most_frequent_keys(read_orders(spark, data_dir), "product_id", top_k)


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with table row counts, the number of products sold and the top product.

    Sold products include those missing from the catalog. The top product is ranked by order
    count, not quantity; null ids are ranked as one product, and the smaller id breaks ties.
    """
    return summarise_sales(
        read_orders(spark, data_dir),
        read_sellers(spark, data_dir),
        read_products(spark, data_dir),
    )


def daily_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct products sold per day, in descending order.

    Orders with a null sale date form their own group, and null product ids are not counted.
    """
    return distinct_products_per_day(read_orders(spark, data_dir))


def rolling_distinct_products(
    spark: SparkSession, data_dir: str, n_days: int = 7
) -> DataFrame:
    """Return rolling ``n_days``, first-sale and cumulative distinct product counts per sale date.

    Distinct counts are not additive across days, but their deltas are. Each sale adds 1 on the
    later of its sale date and the expiry of the product's previous sale, and subtracts 1
    ``n_days`` after its sale date. The cost is therefore independent of the window length.
    """
    sale_date = col("sale_date")
    previous_sale = lag(sale_date).over(
        Window.partitionBy("product_id").orderBy(sale_date)
    )
    product_days = (
        read_orders(spark, data_dir)
        .filter(all_not_null("product_id", "sale_date"))
        .select("product_id", "sale_date")
        .distinct()
        .withColumn("previous_sale", previous_sale)
    )
    events = product_days.select(
        sale_date.alias("sold"),
        when(isnull("previous_sale"), sale_date).alias("debuts"),
        greatest(sale_date, date_add("previous_sale", n_days)).alias("enters"),
        date_add(sale_date, n_days).alias("leaves"),
    )
    daily_event_counts = (
        events.unpivot([], events.columns, "event", "sale_date")
        .filter(all_not_null("sale_date"))
        .groupBy("sale_date")
        .agg(*(count_if(col("event") == name).alias(name) for name in events.columns))
    )
    # Only one row per date remains, so an unpartitioned window is safe.
    date_window = Window.orderBy("sale_date")
    running_totals = daily_event_counts.select(
        "sale_date",
        "sold",
        F.sum(col("enters") - col("leaves"))
        .over(date_window)
        .alias(f"products_{n_days}d"),
        col("debuts").alias("new_products"),
        F.sum("debuts").over(date_window).alias("products_so_far"),
    )
    return running_totals.filter(col("sold") > 0).drop("sold")
