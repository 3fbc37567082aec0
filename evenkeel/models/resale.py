"""Predict which products will sell again, to identify dead stock in the long tail."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from evenkeel.functions.measures import days_before, decay_weight
from evenkeel.functions.predicates import all_not_null
from evenkeel.models import DEFAULT_CUTOFF, DEFAULT_HORIZON_DAYS
from evenkeel.plans.lineage import materialize
from evenkeel.sources.tables import read_orders

# Sales are decayed with a short and a long half-life; the difference captures the trend.
HALF_LIVES_DAYS = (7, 28)


def build_product_features(
    daily_orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build ``features`` as of ``cutoff`` and a ``sold_again`` label per previously sold product.

    ``daily_orders`` must contain ``n_orders`` per product and day.
    """
    age_days = when(col("sale_date") < cutoff, days_before(cutoff))
    n_orders_before = F.sum(when(age_days.isNotNull(), col("n_orders")))
    features = array(
        log(n_orders_before),
        sqrt(F.min(age_days)),
        *(
            log1p(F.sum(decay_weight(age_days, half_life)))
            for half_life in HALF_LIVES_DAYS
        ),
    )
    product_features = daily_orders.groupBy("product_id").agg(
        n_orders_before.alias("n_orders_before"),
        bool_or((-days_before(cutoff)).between(0, horizon_days - 1)).alias(
            "sold_again"
        ),
        array_to_vector(features).alias("features"),
    )
    return product_features.filter(all_not_null("n_orders_before"))


def product_resale_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """Return each product's probability of selling again within the horizon, and the outcome.

    A logistic regression is trained on features from one horizon earlier, so all training labels
    are known by ``cutoff``.
    """
    daily_orders = materialize(
        read_orders(spark, data_dir)
        .filter(all_not_null("product_id", "sale_date"))
        .groupBy("product_id", "sale_date")
        .agg(count("*").alias("n_orders"))
    )
    history = daily_orders.filter(col("sale_date") < cutoff)
    train_df = materialize(
        build_product_features(
            history, cutoff - timedelta(days=horizon_days), horizon_days
        ).select("features", col("sold_again").cast("double").alias("label"))
    )
    products = build_product_features(daily_orders, cutoff, horizon_days)

    n_examples, n_resold = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if 0 < n_resold < n_examples:
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df)
        products = model.transform(products)
        probability = vector_to_array(col("probability"))[1]
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit((n_resold + 1) / (n_examples + 2))
    return products.select(
        "product_id", "n_orders_before", "sold_again", probability.alias("probability")
    )
