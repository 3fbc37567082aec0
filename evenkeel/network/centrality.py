"""PageRank on the product-seller graph, with edges weighted by order count.

The graph is bipartite, so seller scores from two consecutive steps determine all later scores.
Each pass over the edges advances both by two steps. Edges stay partitioned by product
throughout; only seller scores are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import cached_by, materialize
from evenkeel.sources.tables import read_orders

DAMPING = 0.85


def product_seller_centrality(
    spark: SparkSession, data_dir: str, n_steps: int = 20
) -> DataFrame:
    """Compute product and seller PageRank over ``n_steps`` iterations. Scores sum to 1."""
    if n_steps < 1:
        raise ValueError("n_steps must be at least 1")
    weights = (
        read_orders(spark, data_dir)
        .filter(all_not_null("product_id", "seller_id"))
        .groupBy("product_id", "seller_id")
        .agg(count("*").alias("weight"))
        .withColumn("product_share", col("weight") / _sum_over_product(col("weight")))
    )
    # Every node starts with a score of 1; scores are normalised only at the end.
    with cached_by(weights, "product_id") as edges:
        sellers = materialize(
            _aggregate_seller_scores(
                edges, lit(1.0), _apply_damping(F.sum("product_share"))
            )
        )
        sellers = _run_pagerank_steps(edges, sellers, n_steps - 1)
        products = (
            lookup_join(edges, sellers, "seller_id")
            .groupBy("product_id")
            .agg(_apply_damping(F.sum(_seller_contribution("earlier"))).alias("later"))
        )
        nodes = materialize(
            _to_node_scores(products, "product").union(
                _to_node_scores(sellers, "seller")
            )
        )
    return nodes.withColumn("score", col("score") / nodes.agg(count("*")).scalar())


def _run_pagerank_steps(
    edges: DataFrame, sellers: DataFrame, n_steps: int
) -> DataFrame:
    """Advance the ``earlier`` and ``later`` seller scores by ``n_steps``, two steps per pass."""
    product_scores = {
        f"product_after_{step}": _apply_damping(
            _sum_over_product(_seller_contribution(step))
        )
        for step in ("earlier", "later")
    }
    next_scores = [
        _apply_damping(F.sum(col(name) * col("product_share")))
        for name in product_scores
    ]
    n_double_steps, n_single_steps = divmod(n_steps, 2)
    for earlier, later in [(F.max("later"), next_scores[0])] * n_single_steps + [
        next_scores
    ] * n_double_steps:
        scored_edges = lookup_join(edges, sellers, "seller_id").withColumns(
            product_scores
        )
        sellers = materialize(_aggregate_seller_scores(scored_edges, earlier, later))
    return sellers


def _aggregate_seller_scores(
    edges: DataFrame, earlier: Column, later: Column
) -> DataFrame:
    return edges.groupBy("seller_id").agg(
        F.sum("weight").alias("seller_weight"),
        earlier.alias("earlier"),
        later.alias("later"),
    )


def _seller_contribution(score_col: str) -> Column:
    return col(score_col) * col("weight") / col("seller_weight")


def _sum_over_product(amount: Column) -> Column:
    # Each window partition is bounded: a product has one edge per seller.
    return F.sum(amount).over(Window.partitionBy("product_id"))


def _apply_damping(contribution_sum: Column) -> Column:
    return (1 - DAMPING) + DAMPING * contribution_sum


def _to_node_scores(scores: DataFrame, kind: str) -> DataFrame:
    return scores.select(
        lit(kind).alias("kind"),
        col(f"{kind}_id").alias("node_id"),
        scores.later.alias("score"),
    )
