"""Revenue reports based on list price.

Order revenue is quantity sold times the product's catalog price. It is null if the product is
unknown or either value is null. Duplicate rows and negative revenues (returns) are included.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    when,
)

from evenkeel.functions.measures import safe_divide, revenue, sum_or_zero
from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.joins import union_by_name
from evenkeel.operators.quantiles import exact_percentiles
from evenkeel.operators.ranking import top_per_group
from evenkeel.operators.running import with_running_total
from evenkeel.operators.skew import HOT_KEY_COUNT, IS_HOT, SALT, SALT_COUNT, SaltingPlan
from evenkeel.plans.sizing import get_shuffle_partitions
from evenkeel.reports.piece_totals import AGGREGATE_FIRST, join_piece_totals
from evenkeel.sources.tables import labels, read_orders, read_prices, read_products

REPORTED_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Aggregation levels of the revenue cube, indexed by Spark's grouping ID for (day, seller).
CUBE_LEVELS = ("day_seller", "day", "seller", "total")


def average_revenue(
    orders: DataFrame, products: DataFrame, strategy: str = AGGREGATE_FIRST
) -> DataFrame:
    """Return a single row with ``avg_revenue``, which is null if no order has revenue."""
    prices = products.filter(all_not_null("price")).select("product_id", "price")
    joined = join_piece_totals(orders, prices, "product_id", strategy).rows
    return joined.agg(
        safe_divide(F.sum(revenue("pieces")), F.sum("n_counted")).alias("avg_revenue")
    )


def revenue_per_product(
    orders: DataFrame, products: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate orders by product and ``group_cols``, then join the product catalog.

    The result includes ``n_orders``, ``n_priced``, ``revenue`` and the catalog columns.
    Pre-aggregating the orders keeps hot products from skewing the join.
    """
    order_totals = orders.groupBy(*group_cols, "product_id").agg(
        count("*").alias("n_orders"),
        count("num_pieces_sold").alias("n_counted"),
        F.sum("num_pieces_sold").alias("pieces"),
    )
    n_priced = when(all_not_null("price"), col("n_counted")).otherwise(0)
    return (
        order_totals.join(products, "product_id", "left")
        .withColumns({"n_priced": n_priced, "revenue": revenue("pieces")})
        .drop("n_counted", "pieces")
    )


def avg_order_revenue(
    spark: SparkSession, data_dir: str, strategy: str = AGGREGATE_FIRST
) -> DataFrame:
    """Compute average order revenue (quantity sold times list price).

    Orders with a missing price or quantity are excluded. ``strategy`` is aggregate_first,
    broadcast, hot_broadcast, salted, shuffle or auto; it does not change the result.
    """
    orders = read_orders(spark, data_dir, tagged=True)
    return average_revenue(orders, read_products(spark, data_dir), strategy)


def avg_order_revenue_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average order revenue using pre-aggregation and a sort-merge join (no broadcast)."""
    products = read_products(spark, data_dir).hint("merge")
    return average_revenue(read_orders(spark, data_dir), products)


def avg_order_revenue_hot_keys(
    spark: SparkSession,
    data_dir: str,
    top_k: int = HOT_KEY_COUNT,
    n_salts: int | None = None,
) -> DataFrame:
    """Compute average order revenue using a salted join, and count orders for hot products.

    The ``top_k`` most ordered products are each spread over ``n_salts`` salt values, so no task
    joins all orders for one product. ``n_salts`` defaults to the shuffle partition count, with a
    minimum of 101. The choice of hot products does not affect the average.
    """
    n_salts = n_salts or max(SALT_COUNT, get_shuffle_partitions(spark))
    orders = read_orders(spark, data_dir, tagged=True)
    salting_plan = SaltingPlan.fixed(orders, "product_id", top_k, n_salts)
    prices = salting_plan.replicate(read_prices(spark, data_dir))
    joined = salting_plan.salt(orders).join(prices, ["product_id", SALT])
    return joined.filter(all_not_null("num_pieces_sold")).agg(
        safe_divide(F.sum(revenue()), count("*")).alias("avg_revenue"),
        count("*").alias("n_orders"),
        count_if(IS_HOT).alias("n_hot_orders"),
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, distinct products and revenue in a cube over day and seller.

    ``level`` distinguishes subtotals and the grand total from groups with a null day or seller.
    ``n_orders`` includes orders with null revenue; ``avg_revenue`` does not.
    """
    orders = read_orders(spark, data_dir)
    keys = ["sale_date", "seller_id"]
    level = lit(list(CUBE_LEVELS))[grouping_id().cast("int")].alias("level")
    sums = [F.sum(name).alias(name) for name in ("n_orders", "n_priced", "revenue")]
    # Sums roll up from the small day/seller aggregate. Distinct counts are not additive, so the
    # higher levels compute them separately, scanning only the key columns.
    rolled_up = (
        revenue_per_product(orders, read_prices(spark, data_dir), *keys)
        .groupBy(*keys)
        .agg(*sums, count("product_id").alias("n_products"))
        .cube(*keys)
        .agg(
            level,
            *sums,
            when(grouping_id() == 0, F.sum("n_products")).alias("n_products")
        )
    )
    distinct_counts = orders.groupingSets(
        [["sale_date"], ["seller_id"], []], *keys
    ).agg(level, count_distinct("product_id").alias("n_products"))
    # Add a placeholder row so the grand total appears even when there are no orders.
    return (
        union_by_name(rolled_up, distinct_counts, labels(spark, "level", ["total"]))
        .groupBy("level", *keys)
        .agg(
            sum_or_zero("n_orders").alias("n_orders"),
            sum_or_zero("n_products").alias("n_products"),
            F.sum("revenue").alias("revenue"),
            safe_divide(F.sum("revenue"), F.sum("n_priced")).alias("avg_revenue"),
        )
    )


def daily_top_products(
    spark: SparkSession, data_dir: str, n_places: int = 10
) -> DataFrame:
    """Return the top products by revenue for each day. Ties share a rank."""
    orders = read_orders(spark, data_dir).filter(
        all_not_null("sale_date", "num_pieces_sold")
    )
    daily_revenue = (
        revenue_per_product(orders, read_products(spark, data_dir), "sale_date")
        .filter(all_not_null("price"))
        .select("sale_date", "product_id", "product_name", "n_orders", "revenue")
    )
    return top_per_group(
        daily_revenue, "sale_date", [desc("revenue")], n_places, keep_ties=True
    )


def product_revenue_classes(
    spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign an ABC classification.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of total
    revenue, otherwise B if they account for less than ``b_percent``, and otherwise C.
    """
    product_revenue = (
        revenue_per_product(read_orders(spark, data_dir), read_prices(spark, data_dir))
        .filter(col("revenue") > 0)
        .select("product_id", "revenue")
    )
    ranked = with_running_total(
        product_revenue, [desc("revenue"), "product_id"], col("revenue")
    )
    total = col("grand_total")
    preceding_revenue = col("running_total") - col("revenue")
    revenue_class = (
        when(preceding_revenue * 100 < total * a_percent, "A")
        .when(preceding_revenue * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        "place",
        safe_divide(col("running_total"), total).alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def order_revenue_percentiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = REPORTED_PERCENTILES,
) -> DataFrame:
    """Compute exact percentiles of order revenue, which are robust to outliers."""
    histogram = (
        read_orders(spark, data_dir)
        .filter(all_not_null("num_pieces_sold"))
        .groupBy("product_id", "num_pieces_sold")
        .agg(count("*").alias("n_orders"))
        .join(read_prices(spark, data_dir), "product_id")
        .groupBy(revenue().alias("revenue"))
        .agg(F.sum("n_orders").alias("n_orders"))
    )
    return exact_percentiles(histogram, "revenue", "n_orders", percentiles)
