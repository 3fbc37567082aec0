"""Parquet layouts that group rows into files by a key."""

import math
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

from evenkeel.operators.skew import row_hash
from evenkeel.plans.sizing import estimated_bytes
from evenkeel.sources.schemas import ROW_TAG
from evenkeel.sources.tables import validate_overwrite_path, write_table

DEFAULT_FILE_COUNT = 200
TARGET_FILE_BYTES = 128 * 2**20

# Override any session-level limit on records per file, which would split the planned files.
_ONE_FILE_PER_TASK = {"maxRecordsPerFile": "0"}

# Suppress _SUCCESS so a table written in two steps does not appear complete after the first.
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Spark samples this many rows per range partition, so smaller tables get exact bounds cheaply.
_SAMPLED_ROWS_PER_RANGE = 100

# A task that splits its output may leave the last file nearly empty. With at least four files per
# task, the remaining files are at most a third larger than with an even split.
_MIN_FILES_PER_TASK = 4

# A key that fills at least this fraction of an average file gets a dedicated file.
_DEDICATED_FILE_THRESHOLD = 0.5


class Layout(StrEnum):
    """Strategy for distributing rows across files by key."""

    CLUSTERED = "clustered"
    """Write all rows for a key to a single file, regardless of size."""

    BALANCED = "balanced"
    """Write as many evenly sized files as needed; a hot key can span several."""


def write_with_layout(
    df: DataFrame,
    path: str,
    key: str,
    layout: Layout | str,
    n_files: int | None = None,
    **options: str,
) -> DataFrame:
    """Overwrite ``path`` using the given layout and at most ``n_files`` files; return the table."""
    if Layout(layout) is Layout.CLUSTERED:
        return write_clustered(df, path, key, n_files or DEFAULT_FILE_COUNT, **options)
    return write_balanced(df, path, key, n_files or estimate_file_count(df), **options)


def estimate_file_count(df: DataFrame) -> int:
    """Estimate the file count a stored table needs to meet the target size and use every core."""
    n_files_by_size = math.ceil(estimated_bytes(df) / TARGET_FILE_BYTES)
    return max(n_files_by_size, df.sparkSession.sparkContext.defaultParallelism)


def write_clustered(
    df: DataFrame,
    path: str,
    key: str,
    max_files: int = DEFAULT_FILE_COUNT,
    **options: str,
) -> DataFrame:
    """Overwrite ``path``, colocating all rows for each key in one file; return the table.

    Each task writes one file, so a hot key produces a large file and a straggler task. To avoid
    adding work to those tasks, the hottest keys get dedicated files, up to half of ``max_files``.
    Other keys are hash-partitioned across the remaining files. Prefer ``write_balanced`` unless
    readers require each key to be in a single file.
    """
    n_files = min(estimate_file_count(df), max_files)
    counts = _count_rows_per_key(df, key)
    hot_keys = counts.filter(
        col("n") * n_files
        >= _DEDICATED_FILE_THRESHOLD * counts.agg(F.sum("n")).scalar()
    )
    hot_hashes = [
        row.key_hash
        for row in hot_keys.orderBy(desc("n"), "key_hash").take(max_files // 2)
    ]
    n_shared = min(n_files, max_files - len(hot_hashes))
    hot_rank = array_position(lit(hot_hashes).cast("array<long>"), xxhash64(key))
    partition_id = when(hot_rank > 0, hot_rank - 1).otherwise(
        len(hot_hashes) + pmod(F.hash(key), n_shared)
    )
    partitioned = df.repartitionById(
        len(hot_hashes) + n_shared, partition_id.cast("int")
    )
    return write_table(partitioned, path, **_ONE_FILE_PER_TASK, **options)


def write_balanced(
    df: DataFrame,
    path: str,
    key: str,
    n_files: int = DEFAULT_FILE_COUNT,
    **options: str,
) -> DataFrame:
    """Overwrite ``path`` with evenly sized files sorted by key; return the table.

    Rows are range-partitioned by key and row hash, so a hot key spans as many files as needed while
    a rare key stays colocated. Sorting lets readers skip row groups by key.

    A key that accounts for most of a large table does not benefit from a shuffle, so the scan tasks
    write its rows directly. ``df`` is evaluated more than once and must not change between reads.
    """
    stats = _count_rows_per_key(df, key).agg(
        F.sum("n"), F.max("n"), max_by("key_hash", "n")
    )
    n_rows, n_hot, hot_hash = stats.fillna(0).first()
    n_hot_files = n_files * n_hot // n_rows if 2 * n_hot > n_rows else 0
    if n_hot_files < _MIN_FILES_PER_TASK or n_rows < n_files * _SAMPLED_ROWS_PER_RANGE:
        return write_table(
            _range_partition(df, key, n_files), path, **_ONE_FILE_PER_TASK, **options
        )

    is_hot = xxhash64(key) == hot_hash
    mode = "overwrite"
    validate_overwrite_path(df, path)
    if n_hot < n_rows:
        non_hot_df = _range_partition(df.filter(~is_hot), key, n_files - n_hot_files)
        write_table(
            non_hot_df, path, **_ONE_FILE_PER_TASK, **_NO_SUCCESS_MARKER, **options
        )
        mode = "append"
    hot_df = df.filter(is_hot).drop(ROW_TAG)
    n_tasks = min(hot_df.rdd.getNumPartitions(), n_hot_files // _MIN_FILES_PER_TASK)
    # This limit yields at most n_hot_files files, however the rows are distributed across tasks.
    rows_per_file = math.ceil(n_hot / (n_hot_files - n_tasks + 1))
    writer = hot_df.coalesce(n_tasks).write.options(
        maxRecordsPerFile=rows_per_file, **options
    )
    writer.parquet(path, mode)
    return df.sparkSession.read.schema(hot_df.schema).parquet(path)


def write_bucketed(
    df: DataFrame, table: str, path: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Write the catalog table ``table`` to ``path`` with one file per bucket; return the table.

    The catalog stores the bucket spec, so joins and aggregations on ``keys`` avoid a shuffle. An
    existing table is overwritten only if it is external and bucketed by the same keys.
    """
    catalog = df.sparkSession.catalog
    if catalog.tableExists(table):
        bucket_cols = {
            column.name for column in catalog.listColumns(table) if column.isBucket
        }
        if catalog.getTable(table).tableType != "EXTERNAL" or bucket_cols != set(keys):
            raise FileExistsError(f"the table {table} is not earlier output")
    validate_overwrite_path(df, path)
    writer = (
        df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys).sortBy(*keys)
    )
    writer.saveAsTable(table, format="parquet", mode="overwrite", path=path)
    return df.sparkSession.table(table)


def _count_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Count rows per key hash. Hashing lets nulls and all key types be compared uniformly."""
    return df.groupBy(xxhash64(key).alias("key_hash")).agg(count("*").alias("n"))


def _range_partition(df: DataFrame, key: str, n_partitions: int) -> DataFrame:
    hashed = df.withColumn(ROW_TAG, row_hash(df))
    partitioned = hashed.repartitionByRange(n_partitions, key, ROW_TAG).drop(ROW_TAG)
    return partitioned.sortWithinPartitions(key)
