"""Seller performance against daily targets. Orders from unknown sellers are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, unix_date, when

from evenkeel.functions.measures import safe_divide, sum_or_zero
from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.joins import JoinStrategy
from evenkeel.reports.piece_totals import AGGREGATE_FIRST, join_piece_totals
from evenkeel.sources.tables import read_orders, read_sellers


def target_shares(
    orders: DataFrame, sellers: DataFrame, strategy: str = AGGREGATE_FIRST
) -> DataFrame:
    """Compute the mean ratio of order quantity to daily target for each seller with orders.

    ``avg_ratio`` is a fraction, not a percentage, and is null for a null or zero target. Quantities
    are summed exactly before division, so every strategy gives identical results.
    """
    targets = sellers.select("seller_id", "daily_target")
    joined = join_piece_totals(orders, targets, "seller_id", strategy).rows
    totals = joined.groupBy("seller_id", "daily_target").agg(
        F.sum("pieces").alias("pieces"), F.sum("n_counted").alias("n_counted")
    )
    # A raw export can contain duplicate sellers; each order then counts against every target.
    share = safe_divide(col("pieces"), col("daily_target"))
    n_shares = F.sum(when(share.isNotNull(), col("n_counted")))
    return totals.groupBy("seller_id").agg(
        safe_divide(F.sum(share), n_shares).alias("avg_ratio")
    )


def seller_target_share(
    spark: SparkSession, data_dir: str, strategy: str = AGGREGATE_FIRST
) -> DataFrame:
    """Compute the average share of each seller's daily target contributed by one order.

    ``avg_ratio`` is a fraction, and null for a missing or zero target. ``strategy`` is
    aggregate_first, broadcast, hot_broadcast, salted, shuffle or auto; all give the same result.
    """
    orders = read_orders(spark, data_dir, tagged=True)
    return target_shares(orders, read_sellers(spark, data_dir), strategy)


def seller_target_share_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target share using pre-aggregation and a sort-merge join (no broadcast)."""
    return target_shares(
        read_orders(spark, data_dir), read_sellers(spark, data_dir).hint("merge")
    )


def seller_target_share_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target share, broadcasting the sellers table if it is small enough."""
    return seller_target_share(spark, data_dir, JoinStrategy.BROADCAST)


def seller_daily_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's daily target attainment and rank.

    Returns reduce the daily quantity. Attainment and rank are null without a positive target.
    """
    attainment = col("attainment")
    rank_window = Window.partitionBy("sale_date").orderBy(attainment.desc_nulls_last())
    return (
        _daily_seller_totals(spark, data_dir)
        .select(
            "seller_id",
            "sale_date",
            "total_pieces",
            safe_divide(col("total_pieces"), col("target")).alias("attainment"),
            (col("total_pieces") >= col("target")).alias("target_met"),
        )
        .withColumn(
            "place", when(attainment.isNotNull(), dense_rank().over(rank_window))
        )
    )


def seller_target_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each seller's streaks of consecutive calendar days on which the target was met."""
    on_target = _daily_seller_totals(spark, data_dir).filter(
        col("total_pieces") >= col("target")
    )
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    row_number = F.row_number().over(
        Window.partitionBy("seller_id").orderBy("sale_date")
    )
    return (
        on_target.withColumn("run", unix_date("sale_date") - row_number)
        .groupBy("seller_id", "run")
        .agg(
            F.min("sale_date").alias("first_day"),
            F.max("sale_date").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.sum("total_pieces").alias("total_pieces"),
        )
        .drop("run")
    )


def _daily_seller_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known seller's daily quantity and ``target``, which is null unless positive."""
    target = when(col("daily_target") > 0, col("daily_target"))
    targets = read_sellers(spark, data_dir).select("seller_id", target.alias("target"))
    return (
        read_orders(spark, data_dir)
        .filter(all_not_null("sale_date"))
        .groupBy("seller_id", "sale_date")
        .agg(sum_or_zero("num_pieces_sold").alias("total_pieces"))
        .join(targets, "seller_id")
    )
