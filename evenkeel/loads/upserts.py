"""Upserts into tables that hold the latest version of each order and each product.

A merge keeps the highest version of each key under a total ordering, so the result does not
depend on how loads are split, ordered or replayed. Each load writes only its own rows
(merge-on-read); call ``table.compact()`` periodically to make reads a plain scan again.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.functions.predicates import all_not_null
from evenkeel.loads.deliveries import (
    DEFAULT_LOAD_STARTS,
    split_by_arrival,
    split_by_sequence,
)
from evenkeel.operators.ranking import greatest_per_key
from evenkeel.sources.schemas import ORDER, PRODUCT, PRODUCT_UPDATE
from evenkeel.sources.snapshots import SnapshotTable
from evenkeel.sources.tables import read_orders, read_product_updates, read_products
from evenkeel.sources.workspace import resolve_output_folder

# Ordering columns that determine the latest version of a record, highest priority first.
ORDER_PRECEDENCE = (
    "loaded_at",
    "num_pieces_sold",
    "product_id",
    "seller_id",
    "sale_date",
    "bill_raw_text",
)
UPDATE_PRECEDENCE = ("valid_from", "update_id")


class LatestOrders:
    """A table holding the most recently loaded version of each order."""

    def __init__(self, spark: SparkSession, path: str):
        deduplicate = partial(
            greatest_per_key, key="order_id", precedence=ORDER_PRECEDENCE
        )
        self.table = SnapshotTable(spark, path, ORDER, "order_id", combine=deduplicate)

    def merge(self, load: DataFrame) -> None:
        """Upsert orders in a single commit. An empty load creates no commit."""
        if not load.isEmpty():
            self.table.merge(load.select(*ORDER.names))

    def read(self) -> DataFrame:
        """Return the latest record for each order ID."""
        return self.table.read()


class Catalog:
    """The product catalog with its change feed applied.

    Deletes are kept as tombstones, so an older update that arrives late cannot restore a
    deleted product.
    """

    def __init__(self, spark: SparkSession, path: str):
        deduplicate = partial(
            greatest_per_key, key="product_id", precedence=UPDATE_PRECEDENCE
        )
        self.table = SnapshotTable(
            spark, path, PRODUCT_UPDATE, "product_id", combine=deduplicate
        )

    def initialize(self, products: DataFrame) -> None:
        """Write the initial snapshot if the table does not exist. Any update overrides it."""
        if self.table.is_new():
            self.table.replace(products)

    def merge(self, updates: DataFrame) -> None:
        """Apply inserts, updates and deletes.

        Rows with a null ``product_id`` or ``valid_from`` are ignored.
        """
        valid_updates = updates.filter(all_not_null("product_id", "valid_from"))
        if not valid_updates.isEmpty():
            self.table.merge(valid_updates.select(*PRODUCT_UPDATE.names))

    def read(self) -> DataFrame:
        """Return the active products, each with the ``last_update_id`` applied to it."""
        active_products = self.table.read().filter(~col("is_removed").eqNullSafe(True))
        return active_products.select(
            *PRODUCT.names, col("update_id").alias("last_update_id")
        )


def order_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_starts: Sequence[date] = DEFAULT_LOAD_STARTS,
) -> DataFrame:
    """Upsert orders, one load at a time, into a table that holds the latest version of each.

    The most recently loaded record replaces the entire row, including with nulls. An interrupted
    run leaves the table readable; rerun to complete it.
    """
    table = LatestOrders(
        spark, resolve_output_folder(spark, output_dir, "latest-orders")
    )
    for load in split_by_arrival(read_orders(spark, data_dir), load_starts).values():
        table.merge(load)
    return table.read()


def product_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Merge the product change feed into the stored catalog, one load at a time.

    For each product, the change with the latest ``valid_from`` is kept regardless of arrival
    order. Ties are broken by the highest ``update_id``.
    """
    catalog = Catalog(spark, resolve_output_folder(spark, output_dir, "catalog"))
    catalog.initialize(read_products(spark, data_dir))
    for load in split_by_sequence(
        read_product_updates(spark, data_dir), "update_id", n_loads
    ):
        catalog.merge(load)
    return catalog.read()
