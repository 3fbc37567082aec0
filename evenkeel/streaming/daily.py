"""Streaming aggregates by sale date, including late-arriving orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col

from evenkeel.functions.bits import single_bit, word_index
from evenkeel.functions.measures import safe_divide, sum_or_zero
from evenkeel.functions.predicates import build_range_filter
from evenkeel.reports.revenue import revenue_per_product
from evenkeel.sources.streams import order_stream
from evenkeel.sources.tables import read_prices
from evenkeel.sources.workspace import resolve_output_folder
from evenkeel.streaming.base import UpdatingJob

_PRODUCT_BITSET_SCHEMA = "sale_date date, word bigint, bits bigint"
_BITSET_KEYS = ("sale_date", "word")
_PRODUCT_COUNTS_SCHEMA = "sale_date date, distinct_products_sold bigint"
_REVENUE_SCHEMA = (
    "sale_date date, n_orders bigint, n_priced bigint, revenue decimal(38,2)"
)


class DailyDistinctProducts(UpdatingJob):
    """Maintain an exact count of distinct products sold per day.

    Each day's products are stored as a bitset with 64 ids per row. A micro-batch sets its bits,
    which is idempotent, then recounts the days in its date range. Unlike a streaming
    ``dropDuplicates``, this pre-aggregates hot products before the shuffle.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._sold = self.open_table(
            f"{output_dir}/sold",
            _PRODUCT_BITSET_SCHEMA,
            *_BITSET_KEYS,
            combine=_merge_bitsets,
        )
        self._table = self.open_table(
            self.table_path, _PRODUCT_COUNTS_SCHEMA, "sale_date", combine=_max_per_day
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        product_id = col("product_id")
        return stream.select(
            "sale_date",
            word_index(product_id).alias("word"),
            single_bit(product_id).alias("bits"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sold.merge(batch_df)
        counts = (
            self._sold.read()
            .filter(build_range_filter(batch_df, "sale_date"))
            .groupBy("sale_date")
            .agg(sum_or_zero(bit_count("bits")).alias("distinct_products_sold"))
        )
        self._table.merge(counts)

    def result(self) -> DataFrame:
        return self._table.read()


class DailyRevenue(UpdatingJob):
    """Maintain total and average revenue per day, using a static product catalog.

    A stream-static join would shuffle every order for a hot product to one task. Instead, each
    micro-batch is aggregated by day and product, joined to prices, and added to the stored totals.
    """

    def __init__(self, spark: SparkSession, output_dir: str, products: DataFrame):
        super().__init__(spark, output_dir)
        self._table = self.open_table(
            self.table_path, _REVENUE_SCHEMA, "sale_date", combine=_sum_per_day
        )
        self._products = products

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("sale_date", "product_id", "num_pieces_sold")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        product_revenue = revenue_per_product(batch_df, self._products, "sale_date")
        increments = product_revenue.select(
            "sale_date", "n_orders", "n_priced", "revenue"
        )
        self._table.merge(increments, batch_id)

    def result(self) -> DataFrame:
        avg_revenue = safe_divide(col("revenue"), col("n_priced"))
        return self._table.read().withColumn("avg_revenue", avg_revenue)


def stream_daily_distinct_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the exact count of distinct products sold per day."""
    job = DailyDistinctProducts(
        spark, resolve_output_folder(spark, output_dir, "daily-products")
    )
    return job.catch_up(order_stream(spark, data_dir))


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update total and average revenue per day."""
    job_dir = resolve_output_folder(spark, output_dir, "daily-revenue")
    job = DailyRevenue(spark, job_dir, read_prices(spark, data_dir))
    return job.catch_up(order_stream(spark, data_dir))


def _merge_bitsets(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_BITSET_KEYS).agg(bit_or("bits").alias("bits"))


def _max_per_day(rows: DataFrame) -> DataFrame:
    count_col = "distinct_products_sold"
    return rows.groupBy("sale_date").agg(F.max(count_col).alias(count_col))


def _sum_per_day(rows: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in rows.columns if name != "sale_date"
    )
    return rows.groupBy("sale_date").agg(*sum_exprs)
