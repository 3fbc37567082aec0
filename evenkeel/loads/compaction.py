"""Small-file compaction for an orders table partitioned by sale date.

Overwriting a partition is not atomic, so its rows are first backed up to a subdirectory of the
table that readers ignore. If an interrupted run leaves a partition with missing rows, the next
run restores it from the backup. No load may write to the table until compaction has finished.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, xxhash64

from evenkeel.functions.predicates import null_safe_isin
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import materialize
from evenkeel.sources.filesystem import SharedPath
from evenkeel.sources.schemas import ORDER, ROW_TAG
from evenkeel.sources.tables import replace_partitions

logger = logging.getLogger(__name__)

_BACKUP_DIR = "_compaction"

# Marker files: _COMPLETE means a backup is fully written, _SETTLED that it is no longer needed.
_COMPLETE, _SETTLED = "_COMPLETE", "_SETTLED"


def compact_sales_files(
    spark: SparkSession, table_dir: str, target_rows: int = 1_000_000
) -> DataFrame:
    """Rewrite partitions with too many or oversized files and return per-partition file stats.

    A partition of n rows may have up to ceil(n / ``target_rows``) files, each with at most twice
    the target. Partitions within these limits are skipped, so a second run rewrites nothing.
    """
    if target_rows < 1:
        raise ValueError("target_rows must be at least 1")
    _recover_interrupted_runs(spark, table_dir, target_rows)
    files = _get_file_stats(spark, table_dir)
    stats_before = _get_partition_stats(files).select(
        col("sale_date").alias("day"),
        col("n_files").alias("files_before"),
        (
            (col("n_files") > ceil(col("n_rows") / target_rows))
            | (col("largest_file_rows") > 2 * target_rows)
        ).alias("rewritten"),
    )
    days = [row.day for row in stats_before.filter("rewritten").collect()]
    logger.info("Compacting %d days of %s", len(days), table_dir)
    if days:
        backup_root = SharedPath(spark, f"{table_dir}/{_BACKUP_DIR}")
        with backup_root.passing_child(keep_on_failure=True) as backup_dir:
            _read_numbered_rows(spark, table_dir, files, days).write.mode(
                "append"
            ).parquet(backup_dir)
            SharedPath(spark, f"{backup_dir}/{_COMPLETE}").publish_text("")
            _write_days(spark.read.parquet(backup_dir), table_dir, target_rows)
        files = _get_file_stats(spark, table_dir)
    stats_after = _get_partition_stats(files).withColumnRenamed(
        "n_files", "files_after"
    )
    return stats_after.join(
        stats_before, col("sale_date").eqNullSafe(col("day"))
    ).select(
        *stats_after.columns[:3],
        "files_before",
        "files_after",
        "largest_file_rows",
        "rewritten",
    )


def _get_file_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    orders = spark.read.schema(ORDER).parquet(table_dir)
    return materialize(
        orders.groupBy("sale_date", col("_metadata.file_path").alias("_file")).agg(
            count("*").alias("n_rows"), F.sum("num_pieces_sold").alias("total_pieces")
        )
    )


def _get_partition_stats(files: DataFrame) -> DataFrame:
    return files.groupBy("sale_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("total_pieces").alias("total_pieces"),
        count("*").cast("int").alias("n_files"),
        F.max("n_rows").alias("largest_file_rows"),
    )


def _read_numbered_rows(
    spark: SparkSession, table_dir: str, files: DataFrame, days: list
) -> DataFrame:
    """Read all columns for ``days`` and add a zero-based ``_position`` within each partition."""
    running_window = Window.partitionBy("sale_date").orderBy("_file")
    offset = (F.sum("n_rows").over(running_window) - col("n_rows")).alias("_offset")
    orders = (
        spark.read.parquet(table_dir)
        .selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
        )
        .withColumns(
            {"sale_date": col("sale_date").cast("date"), ROW_TAG: xxhash64("_index")}
        )
        .filter(null_safe_isin("sale_date", days))
    )
    with_offset = lookup_join(orders, files.select("_file", offset), "_file")
    numbered_rows = with_offset.withColumn("_position", col("_offset") + col("_index"))
    return numbered_rows.drop("_file", "_index", "_offset", ROW_TAG)


def _write_days(numbered_rows: DataFrame, table_dir: str, target_rows: int) -> None:
    """Overwrite date partitions, shuffling by output file so large ones are written in parallel."""
    repartitioned = numbered_rows.repartition(
        "sale_date", floor(col("_position") / target_rows)
    )
    write_options = {"maxRecordsPerFile": str(target_rows)}
    replace_partitions(
        repartitioned.drop("_position"), table_dir, "sale_date", **write_options
    )


def _recover_interrupted_runs(
    spark: SparkSession, table_dir: str, target_rows: int
) -> None:
    """Restore incomplete partitions from earlier backups, then mark those for retention cleanup."""
    for name in SharedPath(spark, f"{table_dir}/{_BACKUP_DIR}").children():
        backup_dir = f"{table_dir}/{_BACKUP_DIR}/{name}"
        markers = SharedPath(spark, backup_dir).children()
        if _COMPLETE in markers and _SETTLED not in markers:
            backup = spark.read.parquet(backup_dir)
            table_counts = dict(
                _get_partition_stats(_get_file_stats(spark, table_dir))
                .select("sale_date", "n_rows")
                .collect()
            )
            backup_counts = backup.groupBy("sale_date").count().collect()
            incomplete_days = [
                day
                for day, n_rows in backup_counts
                if table_counts.get(day, 0) < n_rows
            ]
            _write_days(
                backup.filter(null_safe_isin("sale_date", incomplete_days)),
                table_dir,
                target_rows,
            )
            SharedPath(spark, f"{backup_dir}/{_SETTLED}").publish_text("")
