"""Size checks that determine whether a table can be broadcast."""

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without running a job.

    The estimate is based on file sizes and is not reduced by filters, aggregations or joins.
    For an accurate size of a derived table, ``materialize`` it first.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, limit_bytes: int | None = None) -> bool:
    """Check whether ``df`` fits in ``limit_bytes`` (default: the session's broadcast threshold)."""
    if limit_bytes is None:
        sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
        limit_bytes = sql_conf.autoBroadcastJoinThreshold()
    return estimated_bytes(df) <= limit_bytes


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
