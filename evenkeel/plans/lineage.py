"""Materialization and caching of intermediate results, resilient to executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from evenkeel.sources.tables import write_table
from evenkeel.sources.workspace import scoped_scratch_path, scratch_path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read it back, truncating the lineage.

    Unlike a checkpoint, a Parquet copy supports column pruning and gives downstream joins
    accurate size statistics. The copy is kept until the application ends.
    """
    return write_table(rows, scratch_path(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so micro-batches leave no scratch files."""
    with scoped_scratch_path(rows.sparkSession) as path:
        yield write_table(rows, path)


@contextmanager
def cached_by(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache ``rows`` partitioned and sorted by ``key``, so repeated passes avoid a shuffle.

    Lineage is preserved, so lost blocks are recomputed.
    """
    cached = rows.repartition(key).sortWithinPartitions(key).persist()
    try:
        # The planner only uses the cache's partitioning once the cache is populated.
        cached.count()
        yield cached
    finally:
        cached.unpersist()
