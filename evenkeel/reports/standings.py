"""Seller rankings per product.

Every job pre-aggregates orders by product and seller, so a product's ranking has one row per
seller regardless of its order volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    lag,
    struct,
    when,
)

from evenkeel.functions.measures import safe_divide, week_start
from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.ranking import with_dense_ranks
from evenkeel.sources.tables import read_orders

# Downstream consumers depend on these exact label values.
SOLE = "Only seller or multiple sellers with the same results"
SECOND = "Second top seller"
LEAST = "Least Seller"


def rank_sellers(orders: DataFrame) -> DataFrame:
    """Rank each product's sellers by ``total_pieces`` in both directions, including null IDs."""
    total_pieces = F.sum("num_pieces_sold").alias("total_pieces")
    totals = orders.groupBy("product_id", "seller_id").agg(total_pieces)
    return with_dense_ranks(totals, "product_id", "total_pieces")


def standing_label() -> Column:
    """Return a ranked seller's label, or null. ``SECOND`` takes precedence over ``LEAST``."""
    is_lowest = col("rank_asc") == 1
    return (
        when(is_lowest & (col("rank_desc") == 1), SOLE)
        .when(col("rank_desc") == 2, SECOND)
        .when(is_lowest, LEAST)
    )


def label_sellers(orders: DataFrame) -> DataFrame:
    """Return one row per product and labelled seller, with the label in ``type``."""
    labelled = rank_sellers(orders).select(
        "product_id", "seller_id", standing_label().alias("type")
    )
    return labelled.filter(all_not_null("type"))


def label_sellers_by_legacy_rule(orders: DataFrame) -> DataFrame:
    """Return one row per product, seller and label under the legacy rule, without a self-join."""
    is_sole = col("rank_asc") == col("rank_desc")
    is_second = col("rank_desc") == 2
    is_excluded = (is_sole | is_second) & all_not_null("product_id", "seller_id")
    is_least = (col("rank_asc") == 1) & ~is_excluded
    labels = array(when(is_sole, SOLE), when(is_second, SECOND), when(is_least, LEAST))
    return (
        rank_sellers(orders)
        .select("product_id", "seller_id", explode(labels).alias("type"))
        .filter(all_not_null("type"))
    )


def seller_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's sellers by total quantity, in ascending and descending order.

    Ranks are dense: ties share a rank and there are no gaps. Null totals rank lowest.
    """
    return rank_sellers(read_orders(spark, data_dir))


def seller_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each product's second-ranked, lowest-ranked, and sole or all-tied sellers.

    Sellers are ranked by total quantity, and ties share a label. With exactly two distinct totals,
    the lower is labelled ``SECOND`` rather than ``LEAST``. Unlabelled sellers are excluded.
    """
    return label_sellers(read_orders(spark, data_dir))


def seller_standings_one_product(
    spark: SparkSession, data_dir: str, product_id: int = 0
) -> DataFrame:
    """Return seller standings for one product, pushing the filter down to the scan."""
    return label_sellers(
        read_orders(spark, data_dir).filter(col("product_id") == product_id)
    )


def sole_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers of products that have one seller, or whose sellers are all tied."""
    return seller_standings(spark, data_dir).filter(col("type") == SOLE)


def second_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers with each product's second-highest total."""
    return seller_standings(spark, data_dir).filter(col("type") == SECOND)


def least_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-ranked sellers of each product with at least three distinct totals."""
    return seller_standings(spark, data_dir).filter(col("type") == LEAST)


def seller_standings_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller standings under the legacy rule, for backward compatibility.

    Any seller with equal ascending and descending ranks is labelled ``SOLE``, including the median
    of an odd number of distinct totals. A lowest-ranked product/seller pair with a null ID is
    labelled ``LEAST`` even if it has another label, so it can appear twice.
    """
    return label_sellers_by_legacy_rule(read_orders(spark, data_dir))


def product_seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's top seller share and seller concentration, excluding returns.

    ``concentration`` is the Herfindahl index: the sum of the sellers' squared shares.
    """
    totals = (
        read_orders(spark, data_dir)
        .filter(all_not_null("product_id", "seller_id") & (col("num_pieces_sold") > 0))
        .groupBy("product_id", "seller_id")
        .agg(F.sum("num_pieces_sold").alias("pieces"))
    )
    return totals.groupBy("product_id").agg(
        count("*").alias("n_sellers"),
        _top_seller().alias("top_seller_id"),
        safe_divide(F.max("pieces"), F.sum("pieces")).alias("top_share"),
        safe_divide(F.sum(F.pow("pieces", 2)), F.pow(F.sum("pieces"), 2)).alias(
            "concentration"
        ),
    )


def weekly_leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which a product's top seller changed from the previous calendar week."""
    leaders = (
        read_orders(spark, data_dir)
        .filter(all_not_null("product_id", "seller_id", "sale_date", "num_pieces_sold"))
        .groupBy("product_id", week_start("sale_date").alias("week_start"), "seller_id")
        .agg(F.sum("num_pieces_sold").alias("pieces"))
        # Shuffle the weekly totals once for both the next aggregation and the window.
        .repartition("product_id")
        .groupBy("product_id", "week_start")
        .agg(_top_seller().alias("leader_id"), F.max("pieces").alias("leader_pieces"))
    )
    window = Window.partitionBy("product_id").orderBy("week_start")
    lag_cols = {
        f"previous_{name}": lag(name).over(window)
        for name in ("week_start", "leader_id", "leader_pieces")
    }
    return (
        leaders.withColumns(lag_cols)
        .filter(datediff("week_start", "previous_week_start") == 7)
        .filter(col("leader_id") != col("previous_leader_id"))
        .drop("previous_week_start")
    )


def _top_seller() -> Column:
    """Return an aggregate for the seller with the most ``pieces``, breaking ties by lowest ID."""
    return F.min(struct(-col("pieces"), "seller_id"))["seller_id"]
