"""Collaborative filtering to recommend products that a seller has not sold yet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log1p,
    sequence,
    struct,
    when,
)

from evenkeel.functions.measures import days_before, decay_weight, stable_sum
from evenkeel.functions.predicates import all_not_null
from evenkeel.models import DEFAULT_CUTOFF
from evenkeel.network.ranges import product_range_overlaps
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.ranking import top_per_group
from evenkeel.operators.running import with_position
from evenkeel.plans.lineage import materialize
from evenkeel.sources.tables import read_orders

DEMAND_HALF_LIFE_DAYS = 14

# Lower bound on a sale's decayed weight. Sums keep six decimals, so old sales would round to zero.
MIN_SALE_WEIGHT = 0.001


def recommend(demand: DataFrame, n_suggestions: int, n_neighbours: int) -> DataFrame:
    """Return each seller's top unsold products, given a ``weight`` per seller and sold product.

    A product's score is the sum of its weights over the seller's nearest neighbours, each
    multiplied by that neighbour's Jaccard similarity to the seller. The neighbour search is exact
    and covers all sellers. A product that no neighbour sells falls back to its negated global
    popularity rank. Every unsold product thus has a score, and the result is the exact top N.
    """
    top_scores = materialize(
        _top_n_per_seller(_score_from_neighbours(demand, n_neighbours), n_suggestions)
    )
    complete = top_scores.filter(col("place") == n_suggestions)
    incomplete = (
        demand.select("seller_id").distinct().join(complete, "seller_id", "left_anti")
    )
    if incomplete.isEmpty():
        return top_scores
    scores = (
        top_scores.drop("place")
        .unionByName(
            _popular_unsold_candidates(demand, materialize(incomplete), n_suggestions)
        )
        .groupBy("seller_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    return _top_n_per_seller(scores, n_suggestions)


def seller_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    n_suggestions: int = 10,
    n_neighbours: int = 10,
) -> DataFrame:
    """Recommend similar sellers' top products that each seller had not sold before ``cutoff``."""
    recency = decay_weight(days_before(cutoff), DEMAND_HALF_LIFE_DAYS)
    weighted_order_count = stable_sum(greatest(recency, lit(MIN_SALE_WEIGHT)))
    demand = materialize(
        read_orders(spark, data_dir)
        .filter(all_not_null("seller_id", "product_id") & (col("sale_date") < cutoff))
        .groupBy("seller_id", "product_id")
        .agg(log1p(weighted_order_count).alias("weight"))
    )
    recommendations = recommend(demand, n_suggestions, n_neighbours)
    return recommendations.select("seller_id", "place", "product_id", "score")


def _top_n_per_seller(scores: DataFrame, n_suggestions: int) -> DataFrame:
    return top_per_group(
        scores, "seller_id", [desc("score"), "product_id"], n_suggestions
    )


def _score_from_neighbours(demand: DataFrame, n_neighbours: int) -> DataFrame:
    symmetric_pairs = array(
        struct(
            col("seller_a").alias("seller_id"), col("seller_b").alias("neighbour_id")
        ),
        struct(
            col("seller_b").alias("seller_id"), col("seller_a").alias("neighbour_id")
        ),
    )
    pairs = product_range_overlaps(demand).select(inline(symmetric_pairs), "overlap")
    nearest = top_per_group(
        pairs, "seller_id", [desc("overlap"), "neighbour_id"], n_neighbours
    )
    # Add each seller once as its own neighbour to flag the products it already sells.
    ids = array("neighbour_id", when(col("place") == 1, col("seller_id")))
    neighbours = materialize(
        nearest.withColumn("neighbour_id", explode(array_compact(ids)))
    )
    # Partition by product so that scores are aggregated without another shuffle.
    neighbour_demand = demand.withColumnRenamed(
        "seller_id", "neighbour_id"
    ).repartition("product_id")
    return (
        lookup_join(neighbour_demand, neighbours, "neighbour_id")
        .groupBy("seller_id", "product_id")
        .agg(
            stable_sum(col("overlap") * col("weight")).alias("score"),
            bool_or(col("seller_id") == col("neighbour_id")).alias("is_sold"),
        )
        .filter(~col("is_sold"))
        .drop("is_sold")
    )


def _popular_unsold_candidates(
    demand: DataFrame, sellers: DataFrame, n_suggestions: int
) -> DataFrame:
    """Return unsold candidates per seller, including the ``n_suggestions`` most popular ones.

    In the popularity ranking, those are at most ``n_suggestions`` ranks after the start or after
    a product the seller has sold, so only those ranks are generated.
    """
    popularity = demand.groupBy("product_id").agg(
        stable_sum(col("weight")).alias("popularity")
    )
    ranking = with_position(popularity, [desc("popularity"), "product_id"], "rank")
    sold = lookup_join(demand, sellers, "seller_id").join(ranking, "product_id")
    sold_ranks = sold.select("seller_id", "rank").unionByName(
        sellers.withColumn("rank", lit(0))
    )
    candidate_ranks = sequence(col("rank") + 1, col("rank") + n_suggestions)
    return (
        sold_ranks.select("seller_id", explode(candidate_ranks).alias("rank"))
        .subtract(sold_ranks)
        .join(ranking, "rank")
        .select("seller_id", "product_id", (-col("rank")).cast("double").alias("score"))
    )
