"""Streaming seller rankings and daily target alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from evenkeel.functions.predicates import all_not_null
from evenkeel.reports.standings import label_sellers
from evenkeel.sources.streams import order_stream
from evenkeel.sources.tables import read_sellers
from evenkeel.sources.workspace import resolve_output_folder
from evenkeel.streaming.base import AggregatingJob, UpdatingJob

_PRODUCT_SELLER_KEYS = ("product_id", "seller_id")
_TOTALS_SCHEMA = "product_id bigint, seller_id bigint, num_pieces_sold bigint"
_ALERTS_SCHEMA = "seller_id bigint, sale_date date, batch_id bigint, daily_target bigint, pieces_at_alert bigint"


class SellerStandings(UpdatingJob):
    """Track each product's second-ranked, lowest-ranked and sole sellers.

    The table stores totals for all sellers, labelled or not; a micro-batch adds only its own sums.
    Labels are derived from the totals at read time, so they are never stale.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._table = self.open_table(
            self.table_path,
            _TOTALS_SCHEMA,
            *_PRODUCT_SELLER_KEYS,
            combine=_sum_per_product_seller
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*_PRODUCT_SELLER_KEYS, "num_pieces_sold")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return label_sellers(self._table.read())


class TargetAlerts(AggregatingJob):
    """Emit one alert per seller and day, in the micro-batch where units sold reach the target.

    Returns (negative quantities) are ignored. Stored alerts are immutable and include their
    ``batch_id`` so that a notifier can fetch the ones it has not sent yet.
    """

    def __init__(self, spark: SparkSession, output_dir: str, sellers: DataFrame):
        super().__init__(spark, output_dir)
        self._table = self.open_table(
            self.table_path, _ALERTS_SCHEMA, "sale_date", "seller_id"
        )
        self._targets = sellers.filter(col("daily_target") > 0).select(
            "seller_id", "daily_target"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(
                all_not_null("seller_id", "sale_date") & (col("num_pieces_sold") > 0)
            )
            .groupBy("seller_id", "sale_date")
            .agg(F.sum("num_pieces_sold").alias("pieces_at_alert"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts = (
            batch_df.join(self._targets, "seller_id")
            .filter(col("pieces_at_alert") >= col("daily_target"))
            .withColumn("batch_id", lit(batch_id))
        )
        self._table.append_new(alerts)

    def alerts_after(self, batch_id: int) -> DataFrame:
        """Return the alerts added by micro-batches after ``batch_id``."""
        return self._table.read().filter(col("batch_id") > batch_id)

    def result(self) -> DataFrame:
        return self._table.read().drop("batch_id")


def stream_seller_standings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each product's second-ranked, lowest-ranked and sole sellers."""
    job = SellerStandings(
        spark, resolve_output_folder(spark, output_dir, "seller-standings")
    )
    return job.catch_up(order_stream(spark, data_dir))


def stream_seller_target_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert as soon as a seller's units sold for a day reach the daily target."""
    job_dir = resolve_output_folder(spark, output_dir, "target-alerts")
    job = TargetAlerts(spark, job_dir, read_sellers(spark, data_dir))
    return job.catch_up(order_stream(spark, data_dir))


def _sum_per_product_seller(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_PRODUCT_SELLER_KEYS).agg(
        F.sum("num_pieces_sold").alias("num_pieces_sold")
    )
