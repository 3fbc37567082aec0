"""Salted bucketing of two tables, so that later joins between them avoid shuffles and skew.

Plain bucketing avoids the shuffle but sends a hot key to a single bucket, and so a single task.
Here the salt is persisted with the rows and included in the bucket key.
"""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators.skew import SALT, SaltingPlan
from evenkeel.sources.layout import estimate_file_count, write_bucketed
from evenkeel.sources.schemas import ROW_TAG
from evenkeel.sources.tables import read_orders, read_products
from evenkeel.sources.workspace import resolve_output_folder


class BucketedTablePair:
    """The catalog tables ``<name>_fact`` and ``<name>_dimension``, bucketed by join key and salt.

    Dimension rows for hot keys are replicated per salt, so read that table only through ``join``.
    """

    def __init__(self, spark: SparkSession, name: str, key: str):
        self._spark = spark
        self._fact_table = f"{name}_fact"
        self._dimension_table = f"{name}_dimension"
        self._key = key

    def create(
        self, fact: DataFrame, dimension: DataFrame, base_dir: str, n_buckets: int
    ) -> None:
        """Shuffle both tables once and write them to ``base_dir``, replacing any existing pair."""
        salting_plan = SaltingPlan.proportional(fact, self._key, n_buckets).frozen()
        salting_plan.require_joinable(fact, dimension, "inner")
        salted_tables = {
            self._fact_table: salting_plan.spread(fact).drop(ROW_TAG),
            self._dimension_table: salting_plan.replicate(dimension),
        }
        for table, df in salted_tables.items():
            write_bucketed(
                df, table, f"{base_dir}/{table}", [self._key, SALT], n_buckets
            )

    def join(self, keep_unmatched: bool = False) -> DataFrame:
        """Inner join the two tables, or left join them if ``keep_unmatched`` is set."""
        fact, dimension = map(
            self._spark.table, (self._fact_table, self._dimension_table)
        )
        how = "left" if keep_unmatched else "inner"
        return fact.join(dimension, [self._key, SALT], how).drop(SALT)


def bucketed_product_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "bucketed_sales",
) -> DataFrame:
    """Write orders and products to matching salted buckets and join them without a shuffle.

    Useful when a product catalog that is too large to broadcast is joined repeatedly. Downstream
    jobs can use ``BucketedTablePair(spark, name, "product_id")`` to get the join with all columns
    of both tables. Each run overwrites the tables for ``name``, so rerun to recover from an
    interrupted run.
    """
    orders = read_orders(spark, data_dir, tagged=True)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    pair = BucketedTablePair(spark, name, "product_id")
    pair.create(
        orders,
        read_products(spark, data_dir),
        resolve_output_folder(spark, output_dir, "bucketed-sales"),
        min(estimate_file_count(orders), max_buckets),
    )
    return pair.join().select(
        "order_id", "product_id", "num_pieces_sold", "product_name", "price"
    )
