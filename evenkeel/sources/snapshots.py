"""A keyed, merge-on-read Parquet table with snapshot isolation.

Plain Parquet cannot be safely overwritten from its own data: a failure mid-write loses data.
Instead, each update writes only its own rows to a new segment under ``data/``, then commits a
segment manifest under ``commits/``. Readers see the previous version until the manifest exists.
Segments are merged on read, so write cost depends on batch size rather than table size.
Compaction is a separate step. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from evenkeel.functions.predicates import build_range_filter
from evenkeel.sources.filesystem import SharedPath
from evenkeel.sources.tables import empty_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    last_batch_id: int = -1
    segments: list[str] = field(default_factory=list)


class SnapshotTable:
    """A versioned table whose rows are identified by ``keys``, using null-safe equality.

    ``combine`` reduces the versions of each key to its current rows, and must give the same result
    on partially combined input. It is not needed for tables written only through ``append_new``.

    The first key should increase over time, like an order ID or date. Files are sorted by it, so
    queries can skip old segments using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *keys: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._path = path
        self._empty = empty_table(spark, schema)
        self._keys = keys
        self._combine = combine
        self._known = _Commit()

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return self._last_commit().version == 0

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later updates do not affect the returned DataFrame."""
        segment_paths = [
            f"{self._path}/data/{name}" for name in self._last_commit().segments
        ]
        if not segment_paths:
            return self._empty
        df = self._spark.read.schema(self._empty.schema).parquet(*segment_paths)
        return self._combine(df) if len(segment_paths) > 1 else df

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, filling missing columns with null."""
        self._commit(self._last_commit(), df, kept=[])

    def append_new(self, df: DataFrame) -> None:
        """Append rows whose key is not in the table. The first key must be numeric or a date."""
        last_commit = self._last_commit()
        if last_commit.segments:
            candidates = self.read().filter(build_range_filter(df, self._keys[0]))
            existing_keys = candidates.select(
                *(col(key).alias(f"_{key}") for key in self._keys)
            )
            join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in self._keys]
            df = df.join(existing_keys, join_condition, "left_anti")
        self._commit(last_commit, df, last_commit.segments)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Commit a batch of changes without reading or rewriting existing data.

        For changes that are not idempotent, such as sums, pass a monotonically increasing
        ``batch_id`` so that already committed batches are skipped.
        """
        last_commit = self._last_commit()
        if batch_id is not None and batch_id <= last_commit.last_batch_id:
            logger.info("%s already holds batch %d", self._path, batch_id)
        else:
            self._commit(
                last_commit, self._combine(changes), last_commit.segments, batch_id
            )

    def compact(self) -> None:
        """Compact the table into one segment, range-partitioned by key, to avoid merge-on-read."""
        if len(self._last_commit().segments) > 1:
            self.replace(self.read().repartitionByRange(*self._keys))

    def unused_folders(self) -> list[str]:
        """List unreferenced segments from old versions and failed writes, for a retention job.

        The table never deletes segments itself, since readers may still be using an old snapshot.
        Call this only when no write is in progress.
        """
        names = SharedPath(self._spark, f"{self._path}/data").children()
        unreferenced = set(names) - set(self._last_commit().segments)
        return sorted(f"{self._path}/data/{name}" for name in unreferenced)

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._path}/commits/{version:012}.json")

    def _last_commit(self) -> _Commit:
        # Cache the last commit so a long-running writer need not relist the commit log.
        if (
            self._known.version == 0
            or self._commit_file(self._known.version + 1).exists()
        ):
            names = SharedPath(self._spark, f"{self._path}/commits").children()
            versions = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
            if versions:
                self._known = _Commit(
                    **json.loads(self._commit_file(max(versions)).read_text())
                )
        return self._known

    def _commit(
        self,
        last_commit: _Commit,
        df: DataFrame,
        kept: list[str],
        batch_id: int | None = None,
    ) -> None:
        """Write ``df`` as a new segment and commit it with the existing segments in ``kept``."""
        segment = uuid4().hex
        aligned = self._empty.unionByName(df, allowMissingColumns=True)
        aligned.sortWithinPartitions(self._keys[0]).write.parquet(
            f"{self._path}/data/{segment}"
        )
        last_batch_id = last_commit.last_batch_id if batch_id is None else batch_id
        commit = _Commit(last_commit.version + 1, last_batch_id, [*kept, segment])
        self._commit_file(commit.version).publish_text(json.dumps(asdict(commit)))
        self._known = commit
        logger.info("%s now has %d segments", self._path, len(commit.segments))
