"""Rank orders by anomaly score.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012): each order is assigned
to one bin per feature, and its score is the sum of those bins' rarities across all orders. Bins
are logarithmic, so there are at most a few hundred, and missing values get their own bin. Scores
and ranks are computed per bin combination, so the orders themselves are never sorted.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    map_from_arrays,
    map_from_entries,
    rint,
    struct,
    try_element_at,
    weekday,
    when,
)

from evenkeel.functions.measures import load_delay_days
from evenkeel.models.order_size import OrderSizeModel
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import materialize
from evenkeel.sources.tables import read_orders, read_prices, read_sellers

FEATURES = ("size", "price", "seller", "delay", "bill")

_OUTPUT_COLUMNS = (
    "order_id",
    "product_id",
    "seller_id",
    "sale_date",
    "num_pieces_sold",
    "predicted_pieces",
)

# Sentinel bins for values with an undefined logarithm, well outside the range of regular bins.
_MISSING_BIN = -10_000
_ZERO_BIN = -10_001
_NEGATIVE_BIN = -10_002

# Rarities are scaled and rounded to integers to bound the number of distinct scores.
_SCORE_SCALE = 1000


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its anomaly ``score``, ``main_reason`` and rank (``place``).

    The features are actual size relative to predicted size, price, the seller's activity on that
    weekday, load delay and bill length. Rank 1 is the most anomalous, and ties share a rank.
    """
    orders = read_orders(spark, data_dir, tagged=True)
    binned = materialize(
        _bin_order_features(
            orders, read_prices(spark, data_dir), read_sellers(spark, data_dir)
        )
    )
    combinations = materialize(
        binned.groupBy(*FEATURES).agg(count("*").alias("n_orders"))
    )
    scores = materialize(_score_bin_combinations(combinations))
    return lookup_join(binned, scores, FEATURES).select(
        *_OUTPUT_COLUMNS, "score", "main_reason", "place"
    )


def _bin_order_features(
    orders: DataFrame, prices: DataFrame, sellers: DataFrame
) -> DataFrame:
    orders = orders.withColumn("bill_length", length("bill_raw_text")).drop(
        "bill_raw_text"
    )
    predictions = OrderSizeModel.fit(orders, prices).predict(orders, prices)
    activity = materialize(_weekday_activity(orders, sellers))
    feature_exprs = {
        "size": col("num_pieces_sold") / col("predicted_pieces"),
        "price": col("price"),
        "seller": try_element_at("activity", weekday("sale_date")),
        "delay": load_delay_days(),
        "bill": col("bill_length"),
    }
    enriched = lookup_join(
        predictions, activity, "seller_id", "left", count_keys_in=orders
    )
    return enriched.select(
        *_OUTPUT_COLUMNS,
        *(_log2_bin(feature_exprs[name]).alias(name) for name in FEATURES),
    )


def _log2_bin(value: Column) -> Column:
    """Bin positive values by rounded log2, using sentinel bins for zero, negatives and nulls."""
    return (
        when(value > 0, rint(log2(value)).cast("int"))
        .when(value == 0, _ZERO_BIN)
        .when(value < 0, _NEGATIVE_BIN)
        .otherwise(_MISSING_BIN)
    )


def _weekday_activity(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """For each known seller, map weekdays to order counts relative to their busiest weekday."""
    activity_ratio = col("n") / F.max("n").over(Window.partitionBy("seller_id"))
    return (
        orders.filter(isnotnull("sale_date"))
        .groupBy("seller_id", weekday("sale_date").alias("weekday"))
        .agg(count("*").alias("n"))
        .join(sellers.select("seller_id"), "seller_id")
        .select("seller_id", struct("weekday", activity_ratio).alias("entry"))
        .groupBy("seller_id")
        .agg(map_from_entries(collect_list("entry")).alias("activity"))
    )


def _score_bin_combinations(combinations: DataFrame) -> DataFrame:
    """Compute the ``score``, ``main_reason`` and rank (``place``) of each bin combination."""
    rarities = _rarity_scores(combinations)
    main_reason = greatest(
        *(
            struct(rarities[name].alias("rarity"), lit(name).alias("trait"))
            for name in FEATURES
        )
    )
    scored = combinations.withColumns(
        {"points": sum(rarities.values()), "main_reason": main_reason["trait"]}
    )
    # The unpartitioned window is safe: a rarity is at most the log of the row count, so even a
    # trillion orders produce fewer than 140,000 distinct scores.
    n_orders = F.sum("n_orders")
    n_ranked_higher = F.sum(n_orders).over(Window.orderBy(desc("points"))) - n_orders
    ranks = scored.groupBy("points").agg((n_ranked_higher + 1).alias("place"))
    score = (col("points") / _SCORE_SCALE).alias("score")
    return scored.join(ranks, "points").select(*FEATURES, score, "main_reason", "place")


def _rarity_scores(combinations: DataFrame) -> dict[str, Column]:
    """Return a rarity column per feature: log(max bin count / bin count), as a scaled integer."""
    histograms: dict[str, dict[int, int]] = {feature: {} for feature in FEATURES}
    bins = combinations.unpivot("n_orders", list(FEATURES), "trait", "band")
    for feature, bin_id, n_orders in (
        bins.groupBy("trait", "band").sum("n_orders").collect()
    ):
        histograms[feature][bin_id] = n_orders

    def build_rarity_expr(feature: str) -> Column:
        max_count = max(histograms[feature].values(), default=1)
        scores = [
            round(math.log(max_count / n) * _SCORE_SCALE)
            for n in histograms[feature].values()
        ]
        score_by_bin = map_from_arrays(
            lit(list(histograms[feature])).cast("array<int>"),
            lit(scores).cast("array<int>"),
        )
        return try_element_at(score_by_bin, col(feature))

    return {feature: build_rarity_expr(feature) for feature in FEATURES}
