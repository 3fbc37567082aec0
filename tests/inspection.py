"""Helpers to inspect query plans, files and docs, override session config and inject failures."""

import itertools
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.filesystem import SharedPath


def documented_columns() -> dict[str, list[tuple[str, ...]]]:
    """Parse each job's column names and types from ``docs/jobs.md``."""
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    rows = re.findall(r"^\| `(\w+)` \| .+ \| (.+) \|$", text, re.MULTILINE)
    return {
        job: [tuple(column.split()) for column in columns.split(", ")]
        for job, columns in rows
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a single-table query and return the number of rows scanned after data skipping."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def data_files(directory: Path | str, suffix: str = "parquet") -> list[Path]:
    """Recursively list the data files under a directory, sorted by path."""
    return sorted(
        path for path in Path(directory).rglob(f"*.{suffix}") if path.is_file()
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def failing_commit(number: int, after_publishing: bool = False) -> Iterator[None]:
    """Inject a failure just before, or just after, a job's ``number``-th table commit."""
    original_publish = SharedPath.publish_text
    call_counter = itertools.count(1)

    def publish_or_fail(path: SharedPath, text: str) -> None:
        should_fail = next(call_counter) == number
        if after_publishing or not should_fail:
            original_publish(path, text)
        if should_fail:
            raise OSError("stopped by the test")

    with mock.patch.object(SharedPath, "publish_text", publish_or_fail):
        yield
