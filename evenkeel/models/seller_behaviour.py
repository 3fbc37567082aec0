"""Per-seller models of order size. Only positive quantities are used."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, regr_intercept, regr_slope, when

from evenkeel.functions.measures import safe_divide
from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import cached_by, materialize
from evenkeel.sources.tables import read_orders, read_prices


def seller_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of log quantity on log list price for each seller."""
    orders = _filter_valid_orders(read_orders(spark, data_dir, tagged=True))
    prices = read_prices(spark, data_dir).filter(col("price") > 0)
    x, y = log("price"), log("num_pieces_sold")
    has_price_variation = F.min("price") < F.max("price")
    return (
        lookup_join(orders, prices, "product_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("n_orders"),
            when(has_price_variation, regr_slope(y, x)).alias("elasticity"),
            when(has_price_variation, regr_intercept(y, x)).alias("intercept"),
        )
    )


def seller_effects(
    spark: SparkSession, data_dir: str, n_passes: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Estimate each seller's effect on log order size, controlling for product mix.

    Product and seller effects are fitted alternately to each other's residuals, each regularised
    with ``shrinkage`` pseudo-observations of average size. Iterations run on totals per product
    and seller, which stay partitioned by product; only seller effects are shuffled.
    """
    totals = (
        _filter_valid_orders(read_orders(spark, data_dir))
        .groupBy("product_id", "seller_id")
        .agg(count("*").alias("n"), F.sum(log("num_pieces_sold")).alias("log_pieces"))
    )
    n = col("n")
    product_window = Window.partitionBy("product_id")
    with cached_by(totals, "product_id") as cached_totals:
        mean = cached_totals.agg(safe_divide(F.sum("log_pieces"), F.sum(n))).first()[0]
        centred = col("log_pieces") - n * lit(mean).cast("double")
        residual_sum = F.sum(centred - n * col("effect")).over(product_window)
        product_effect = residual_sum / (F.sum(n).over(product_window) + shrinkage)
        seller_effect = F.sum(centred - n * col("product_effect")) / (
            F.sum(n) + shrinkage
        )

        def refit(totals_with_effects: DataFrame) -> DataFrame:
            return (
                totals_with_effects.withColumn("product_effect", product_effect)
                .groupBy("seller_id")
                .agg(F.sum(n).alias("n_orders"), seller_effect.alias("effect"))
            )

        sellers = materialize(refit(cached_totals.withColumn("effect", lit(0.0))))
        for _ in range(n_passes - 1):
            sellers = materialize(
                refit(lookup_join(cached_totals, sellers, "seller_id"))
            )
    return sellers


def _filter_valid_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(
        all_not_null("product_id", "seller_id") & (col("num_pieces_sold") > 0)
    )
