"""Forecast daily order counts for each seller."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    date_sub,
    explode,
    lit,
    sequence,
    transform,
    when,
)

from evenkeel.functions.measures import days_before, decay_weight, sum_or_zero
from evenkeel.functions.predicates import all_not_null
from evenkeel.models import DEFAULT_CUTOFF, DEFAULT_HORIZON_DAYS
from evenkeel.plans.lineage import materialize
from evenkeel.sources.tables import read_orders, read_sellers

LEVEL_HALF_LIFE_DAYS = 10
# Prior weight, in orders, for smoothing a seller's weekly seasonality toward the global pattern.
PATTERN_PRIOR_ORDERS = 10

_WEEKDAYS = range(7)


def fit_weekday_forecasts(daily_orders: DataFrame, cutoff: date) -> DataFrame:
    """Fit ``by_weekday``, the expected orders from Monday to Sunday, for each seller with history.

    ``daily_orders`` has ``n_orders`` per seller and day. The forecast is the seller's weekly
    seasonality, scaled to match their exponentially weighted order count before ``cutoff``.
    Missing days after the seller's first sale count as zero orders.
    """
    history = daily_orders.filter(col("sale_date") < cutoff)
    n_orders = col("n_orders")
    age_days = days_before(cutoff)
    weekday_orders = [
        sum_or_zero(when(F.weekday("sale_date") == weekday, n_orders))
        for weekday in _WEEKDAYS
    ]
    global_counts = [count + 1 for count in history.agg(*weekday_orders).first()]
    priors = [
        PATTERN_PRIOR_ORDERS * count / sum(global_counts) for count in global_counts
    ]
    seller_stats = history.groupBy("seller_id").agg(
        array(*(count + prior for count, prior in zip(weekday_orders, priors))).alias(
            "pattern"
        ),
        F.sum(n_orders * decay_weight(age_days, LEVEL_HALF_LIFE_DAYS)).alias(
            "recent_orders"
        ),
        F.max(age_days).alias("days_active"),
    )
    seasonality = col("pattern")
    weighted_seasonality = aggregate(
        sequence(lit(1), "days_active"),
        lit(0.0),
        lambda acc, lag: acc
        + seasonality[F.weekday(date_sub(lit(cutoff), lag))]
        * decay_weight(lag, LEVEL_HALF_LIFE_DAYS),
    )
    with_scale = seller_stats.withColumn(
        "scale", col("recent_orders") / weighted_seasonality
    )
    by_weekday = transform(seasonality, lambda count: count * col("scale"))
    return with_scale.select("seller_id", by_weekday.alias("by_weekday"))


def seller_daily_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """Return forecast and actual order counts for each known seller and day in the horizon."""
    last_day = cutoff + timedelta(days=horizon_days - 1)
    daily_orders = materialize(
        read_orders(spark, data_dir)
        .filter(all_not_null("seller_id") & (col("sale_date") <= last_day))
        .groupBy("seller_id", "sale_date")
        .agg(F.count("*").alias("n_orders"))
    )
    forecast = col("by_weekday")[F.weekday("sale_date")]
    return (
        read_sellers(spark, data_dir)
        .join(fit_weekday_forecasts(daily_orders, cutoff), "seller_id", "left")
        .withColumn("sale_date", explode(sequence(lit(cutoff), lit(last_day))))
        .join(daily_orders, ["seller_id", "sale_date"], "left")
        .select(
            "seller_id",
            "sale_date",
            coalesce("n_orders", lit(0)).alias("actual_orders"),
            coalesce(forecast, lit(0.0)).alias("forecast_orders"),
        )
    )
