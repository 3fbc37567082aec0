"""Structured Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from evenkeel.sources.csv_files import export_options
from evenkeel.sources.filesystem import SharedPath
from evenkeel.sources.schemas import ORDER, Export, to_string_schema
from evenkeel.sources.tables import orders_path

# Process backlogs in micro-batches of this size to limit the work lost if the query stops.
DEFAULT_BATCH_BYTES = 256 * 2**30

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_ANY_FILE_AGE = "36500d"


def order_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the orders table in micro-batches of approximately ``batch_bytes``."""
    path = orders_path(data_dir)
    if SharedPath(spark, path).is_file():
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    return _reader(spark, ORDER, batch_bytes).parquet(path)


def export_stream(
    spark: SparkSession,
    export_dir: str,
    export: Export,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    line_sep: str | None = None,
) -> DataFrame:
    """Stream an export's CSV files as string columns, dropping malformed records."""
    reader = _reader(spark, to_string_schema(export.schema), batch_bytes)
    return reader.options(**export_options(line_sep)).csv(export.csv_path(export_dir))


def _reader(
    spark: SparkSession, schema: StructType, batch_bytes: int
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge=_ANY_FILE_AGE)
