"""Benchmarks for choosing a join strategy for a dataset."""

import time

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.functions.measures import safe_divide, revenue, sum_or_zero
from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.joins import JoinStrategy
from evenkeel.plans.lineage import materialize
from evenkeel.reports.piece_totals import STRATEGIES, join_piece_totals
from evenkeel.session import clone_session
from evenkeel.sources.tables import read_orders, read_prices, read_sellers

SKIPPED = "skipped"

# Prevent Spark from choosing its own join strategy or coalescing or splitting partitions.
_BENCHMARK_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
_WARM_UP_ROWS = 20_000

_BENCHMARK_SCHEMA = (
    "join_name string, strategy string, ran_as string, seconds double, mean_value double, "
    "n_joined_rows bigint, n_tasks bigint, largest_task_rows bigint, largest_task_share double, "
    "imbalance double"
)


def join_strategy_comparison(
    spark: SparkSession, data_dir: str, max_task_rows: int = 50_000_000
) -> DataFrame:
    """Benchmark each strategy on the revenue and target joins, reporting runtime and task skew.

    ``ran_as`` is the strategy actually used: a broadcast that fails its size check falls back to
    salting, and the plain shuffle is skipped if any key has more than ``max_task_rows`` orders.
    All strategies must agree on ``mean_value``, the average revenue or target share.
    ``largest_task_share`` is the largest task's row count divided by the total order count.
    ``imbalance`` compares that row count to an even split across all ``n_tasks`` planned tasks,
    including empty ones; it is below 1 when orders are pre-aggregated. The benchmarks run
    eagerly and sequentially, after an untimed warm-up.
    """
    session = clone_session(spark, _BENCHMARK_SETTINGS)
    orders = read_orders(session, data_dir, tagged=True).drop("bill_raw_text")
    targets = read_sellers(session, data_dir).select("seller_id", "daily_target")
    joins = {
        "revenue": (read_prices(session, data_dir), "product_id", revenue("pieces")),
        "target_share": (
            targets,
            "seller_id",
            safe_divide(col("pieces"), col("daily_target")),
        ),
    }
    results = []
    warm_up_orders = materialize(orders.coalesce(1).limit(_WARM_UP_ROWS))
    for name, (dimension, key, value) in joins.items():
        counts = orders.groupBy(key).count()
        n_orders, max_key_rows = counts.agg(F.sum("count"), F.max("count")).first()
        warm_up_dimension = materialize(dimension.coalesce(1).limit(_WARM_UP_ROWS))
        for strategy in STRATEGIES:
            _benchmark_join(
                warm_up_orders, warm_up_dimension, key, strategy, value, _WARM_UP_ROWS
            )
        for strategy in STRATEGIES:
            result = {"join_name": name, "strategy": str(strategy), "ran_as": SKIPPED}
            if strategy != JoinStrategy.SHUFFLE or (max_key_rows or 0) <= max_task_rows:
                result |= _benchmark_join(
                    orders, dimension, key, strategy, value, n_orders
                )
            results.append(result)
    schema = to_arrow_schema(StructType.fromDDL(_BENCHMARK_SCHEMA))
    report = spark.createDataFrame(pa.Table.from_pylist(results, schema))
    min_seconds = F.min("seconds").over(Window.partitionBy("join_name"))
    return report.withColumn("is_fastest", col("seconds").eqNullSafe(min_seconds))


def _benchmark_join(
    orders: DataFrame,
    dimension: DataFrame,
    key: str,
    strategy: str,
    value: Column,
    n_orders: int,
) -> dict[str, object]:
    """Run a join once and return the ``_BENCHMARK_SCHEMA`` fields from ``ran_as`` onward."""
    start_time = time.perf_counter()
    joined, ran_as = join_piece_totals(orders, dimension, key, strategy)
    output = joined.select(
        spark_partition_id().alias("task"), value.alias("value"), "n_counted"
    )
    task_stats = output.groupBy("task").agg(
        count("*").alias("n_rows"),
        F.sum("value").alias("total"),
        F.sum(when(all_not_null("value"), col("n_counted"))).alias("n_valued"),
    )
    metrics = task_stats.agg(
        safe_divide(F.sum("total"), F.sum("n_valued")).alias("mean_value"),
        sum_or_zero("n_rows").alias("n_joined_rows"),
        F.max("n_rows").alias("largest_task_rows"),
        safe_divide(F.max("n_rows"), lit(n_orders)).alias("largest_task_share"),
    ).first()
    seconds = time.perf_counter() - start_time
    n_tasks = output.rdd.getNumPartitions()
    largest_task_share = metrics.largest_task_share
    return metrics.asDict() | {
        "ran_as": str(ran_as),
        "seconds": seconds,
        "n_tasks": n_tasks,
        "imbalance": largest_task_share and largest_task_share * n_tasks,
    }
