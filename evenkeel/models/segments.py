"""Cluster sold products by price, popularity and order size."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log, stddev_pop, struct

from evenkeel.functions.draws import DEFAULT_SEED
from evenkeel.functions.measures import safe_divide
from evenkeel.plans.lineage import materialize
from evenkeel.sources.tables import read_orders, read_prices

FEATURE_COLUMNS = ("price", "n_orders", "avg_pieces")

_POINTS_PER_TASK = 50_000


def product_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each sold product a ``segment`` using k-means on standardised log features."""
    products = materialize(
        read_orders(spark, data_dir)
        .filter(F.col("num_pieces_sold") > 0)
        .groupBy("product_id")
        .agg(
            count("*").alias("n_orders"),
            safe_divide(F.sum("num_pieces_sold"), count("*")).alias("avg_pieces"),
        )
        .join(read_prices(spark, data_dir).filter(F.col("price") > 0), "product_id")
        .select("product_id", *FEATURE_COLUMNS)
    )
    log_cols = [log(name) for name in FEATURE_COLUMNS]
    n_products, *stats = products.agg(
        count("*"), *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    if n_products == 0:
        return products.withColumn("segment", lit(0))

    scaled_cols = [
        (col - mean) / (std or math.inf) for col, (mean, std) in zip(log_cols, stats)
    ]
    features_df = products.withColumn("features", array_to_vector(array(*scaled_cols)))
    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    n_partitions = math.ceil(n_products / _POINTS_PER_TASK)
    train_df = features_df.repartition(n_partitions, "product_id").sortWithinPartitions(
        "product_id"
    )
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(train_df).transform(features_df).drop("features")
