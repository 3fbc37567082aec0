"""Order size model for validating quantities and imputing missing ones."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, get, lit, log

from evenkeel.functions.predicates import all_not_null
from evenkeel.models import DEFAULT_CUTOFF
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import materialize
from evenkeel.sources.tables import read_orders, read_prices

# Ridge penalties: an effect estimated from about this many orders is shrunk by half.
LEVEL_PENALTY = 5.0
SLOPE_PENALTY = 20.0


@dataclass(frozen=True)
class _Trend:
    """Global trend: a linear term in log price plus an effect per weekday (Monday is 0)."""

    mean_log_price: float
    mean_log_pieces: float
    slope: float
    weekday_levels: list[float]

    @classmethod
    def fit(cls, order_totals: DataFrame) -> Self:
        n = col("n")
        x = col("log_price")
        y = col("log_pieces")
        moments = {"n": n, "x": n * x, "y": y, "xx": n * x * x, "xy": x * y}
        sums = [F.sum(term).alias(name) for name, term in moments.items()]
        weekday_stats = order_totals.groupBy("weekday").agg(*sums).collect()
        totals = {name: sum(row[name] for row in weekday_stats) for name in moments}
        mean_x, mean_y = (totals[name] / max(totals["n"], 1) for name in ("x", "y"))
        sum_of_squares = totals["xx"] - mean_x * totals["x"]
        slope = (totals["xy"] - mean_x * totals["y"]) / (sum_of_squares + SLOPE_PENALTY)
        levels = {
            row.weekday: (row.y - row.n * mean_y - slope * (row.x - row.n * mean_x))
            / (row.n + LEVEL_PENALTY)
            for row in weekday_stats
        }
        return cls(
            mean_x, mean_y, slope, [levels.get(weekday, 0.0) for weekday in range(7)]
        )

    def price_offset(self) -> Column:
        return _coalesce_zero(col("log_price") - self.mean_log_price)

    def log_pieces(self) -> Column:
        weekday_level = _coalesce_zero(get(lit(self.weekday_levels), "weekday"))
        return self.mean_log_pieces + self.slope * self.price_offset() + weekday_level


@dataclass(frozen=True)
class OrderSizeModel:
    """Additive model of log quantity: global trend, per-seller log price fit and product effect.

    Each component is fitted in closed form to the residuals of the previous ones, using totals
    per product, seller and weekday. Seller and product coefficients are stored as DataFrames, so
    the model scales to any number of either.
    """

    trend: _Trend
    sellers: DataFrame
    products: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame, prices: DataFrame) -> Self:
        """Fit on orders with a non-null seller, a positive quantity and a positive price."""
        totals = materialize(
            orders.filter(all_not_null("seller_id") & (col("num_pieces_sold") > 0))
            .groupBy("product_id", "seller_id", F.weekday("sale_date").alias("weekday"))
            .agg(
                count("*").alias("n"), F.sum(log("num_pieces_sold")).alias("log_pieces")
            )
            .join(prices.filter(col("price") > 0), "product_id")
            .withColumn("log_price", log("price"))
        )
        trend = _Trend.fit(totals)
        n, x = col("n"), trend.price_offset()
        residual = col("log_pieces") - n * trend.log_pieces()
        sellers = materialize(
            totals.groupBy("seller_id").agg(*_ridge_coefficients(n, x, residual))
        )
        residual = residual - n * _seller_effect(x)
        products = (
            lookup_join(totals, sellers, "seller_id")
            .groupBy("product_id")
            .agg((F.sum(residual) / (F.sum(n) + LEVEL_PENALTY)).alias("product_level"))
        )
        return cls(trend, sellers, products)

    def predict(self, orders: DataFrame, prices: DataFrame) -> DataFrame:
        """Add ``price`` and ``predicted_pieces``. Null or unseen inputs are treated as average."""
        catalog = materialize(prices.join(self.products, "product_id", "left"))
        joined = lookup_join(orders, catalog, "product_id", "left")
        joined = lookup_join(
            joined, self.sellers, "seller_id", "left", count_keys_in=orders
        ).withColumns({"log_price": log("price"), "weekday": F.weekday("sale_date")})
        log_pieces = (
            self.trend.log_pieces()
            + _coalesce_zero(_seller_effect(self.trend.price_offset()))
            + _coalesce_zero(col("product_level"))
        )
        return joined.select(
            *orders.columns, "price", exp(log_pieces).alias("predicted_pieces")
        )


def order_pieces_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the size of each order on or after it."""
    orders = read_orders(spark, data_dir, tagged=True).filter(all_not_null("seller_id"))
    prices = read_prices(spark, data_dir)
    model = OrderSizeModel.fit(orders.filter(col("sale_date") < cutoff), prices)
    predictions = model.predict(orders.filter(col("sale_date") >= cutoff), prices)
    return predictions.filter(col("price") > 0).select(
        "order_id",
        "product_id",
        "seller_id",
        "sale_date",
        "num_pieces_sold",
        "predicted_pieces",
    )


def _ridge_coefficients(n: Column, x: Column, y_total: Column) -> tuple[Column, Column]:
    """Return aggregates that solve the ridge normal equations for the intercept and slope."""
    ridge_n = F.sum(n) + LEVEL_PENALTY
    ridge_xx = F.sum(n * x * x) + SLOPE_PENALTY
    sum_x = F.sum(n * x)
    sum_y = F.sum(y_total)
    sum_xy = F.sum(x * y_total)
    determinant = ridge_n * ridge_xx - sum_x * sum_x
    return (
        ((ridge_xx * sum_y - sum_x * sum_xy) / determinant).alias("seller_level"),
        ((ridge_n * sum_xy - sum_x * sum_y) / determinant).alias("seller_slope"),
    )


def _seller_effect(price_offset: Column) -> Column:
    return col("seller_level") + col("seller_slope") * price_offset


def _coalesce_zero(effect: Column) -> Column:
    return coalesce(effect, lit(0.0))
