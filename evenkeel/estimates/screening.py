"""Approximate duplicate detection for new bills, using a Bloom filter of historical bills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from evenkeel.functions.predicates import all_not_null
from evenkeel.loads.deliveries import split_by_arrival
from evenkeel.operators.bloom import BloomTable
from evenkeel.sources.tables import read_orders
from evenkeel.sources.workspace import resolve_output_folder

DEFAULT_FIRST_NEW_DAY = date(2024, 4, 8)


def flag_seen_bills(new_orders: DataFrame, bloom_filter: BloomTable) -> DataFrame:
    """Return each distinct bill text with its ``n_rows`` count and a ``maybe_seen`` flag."""
    bills = (
        new_orders.filter(all_not_null("bill_raw_text"))
        .groupBy("bill_raw_text")
        .agg(count("*").alias("n_rows"))
    )
    return bloom_filter.probe(bills, "bill_raw_text", "maybe_seen")


def approx_seen_bills(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_new_day: date = DEFAULT_FIRST_NEW_DAY,
) -> DataFrame:
    """Save a Bloom filter of historical bills and check newly arrived bills against it.

    There are no false negatives; the false positive rate is about 0.5%.
    """
    history, new_orders = split_by_arrival(
        read_orders(spark, data_dir), [first_new_day]
    ).values()
    bloom_dir = resolve_output_folder(spark, output_dir, "seen-bills")
    BloomTable.build(history, "bill_raw_text", capacity=history.count()).save(bloom_dir)
    return flag_seen_bills(new_orders, BloomTable.load(spark, bloom_dir))
