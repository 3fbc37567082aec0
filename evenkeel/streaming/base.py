"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from evenkeel.sources.snapshots import SnapshotTable

# State is never evicted, so keep it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its ``checkpoint`` and result ``table`` in one directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.checkpoint_path = f"{output_dir}/checkpoint"
        self.table_path = f"{output_dir}/table"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return the writer for the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.sink(self.transform(stream)).trigger(**trigger)
        with _default_settings(stream.sparkSession, _STATE_SETTINGS):
            return writer.option("checkpointLocation", self.checkpoint_path).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class UpdatingJob(StreamJob):
    """A streaming job that updates its ``tables`` with ``foreachBatch``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.tables: list[SnapshotTable] = []

    def open_table(
        self, path: str, schema: StructType | str, *keys: str, **kwargs
    ) -> SnapshotTable:
        """Open a ``SnapshotTable`` and register it with this job."""
        self.tables.append(SnapshotTable(self.spark, path, schema, *keys, **kwargs))
        return self.tables[-1]

    def compact(self) -> None:
        """Compact each table into a single segment. Call this only while the job is stopped."""
        for table in self.tables:
            table.compact()

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a restart can replay the last batch."""

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self.store)


class AggregatingJob(UpdatingJob):
    """A stateful aggregation in update mode: each micro-batch holds only changed aggregates."""

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode("update").foreachBatch(self._store_changes)

    def _store_changes(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the state, so materialize it once even if the table skips it.
        try:
            if batch_df.persist().count():
                self.store(batch_df, batch_id)
        finally:
            batch_df.unpersist()


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a query copies them on startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
