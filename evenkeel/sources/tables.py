"""Read Parquet tables with their declared schemas, and write them.

A data directory holds either typed tables (``sales_orders.parquet``, ``products.parquet``, ...) or
the all-string tables written by CSV ingest (``sales_parquet``, ``products_parquet``, ...). The
readers accept both, so a job can run directly after an ingest.
"""

import functools
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from evenkeel.functions.parsing import parse_text
from evenkeel.sources import schemas
from evenkeel.sources.filesystem import SharedPath
from evenkeel.sources.schemas import ROW_TAG, Export

# Maps current column names to the legacy names used by older exports.
_FORMER_NAMES = {"sale_date": "date"}

# File name prefixes of Spark's data, marker and checksum files.
_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._")


def read_table(
    spark: SparkSession, path: str, schema: StructType, tagged: bool = False
) -> DataFrame:
    """Read a Parquet file or directory and cast it to ``schema``. Unparseable strings become null.

    If ``tagged`` is set, add ``ROW_TAG``, a hash of the first column and the row's index in its
    file. Salting and sampling on it treat exact duplicates as separate rows, and are deterministic
    across task retries, file renames and different input splits.
    """
    stored_schema = _stored_schema(spark, path)
    columns = [_cast_to_field(field, stored_schema, path) for field in schema]
    if tagged:
        columns.append(xxhash64(columns[0], "_metadata.row_index").alias(ROW_TAG))
    return spark.read.schema(stored_schema).parquet(path).select(*columns)


def write_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite the Parquet directory at ``path`` and return the written table."""
    validate_overwrite_path(df, path)
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, *partition_cols: str, **options: str
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.partitionBy(*partition_cols).parquet(path)


def validate_overwrite_path(df: DataFrame, path: str) -> None:
    """Raise if ``path`` is an input of ``df`` or contains anything other than Spark output.

    An overwrite clears the directory first, so a mistyped path would cause data loss.
    """
    target_dir = SharedPath(df.sparkSession, path)
    names = target_dir.children()
    if unexpected := [name for name in names if not name.startswith(_OUTPUT_PREFIXES)]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not earlier output"
        )
    if names and target_dir.uri() in map(posixpath.dirname, df.inputFiles()):
        raise FileExistsError(f"{path} is an input of the rows that would replace it")


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it has not been written yet."""
    empty_df = empty_table(spark, schema)
    if not SharedPath(spark, path).exists():
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def labels(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Build a single-column DataFrame from a short list of string literals."""
    return spark.tvf.explode(lit(list(values))).toDF(column)


def orders_path(data_dir: str) -> str:
    """Return the path of the typed orders table in ``data_dir``."""
    return f"{data_dir}/sales_orders.parquet"


def read_orders(spark: SparkSession, data_dir: str, tagged: bool = False) -> DataFrame:
    """Read the orders. There is no ``loaded_at`` column if the source is an all-string table."""
    typed_path = orders_path(data_dir)
    return _read_typed_or_export(
        spark, data_dir, typed_path, schemas.ORDER, schemas.SALES_EXPORT, tagged
    )


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog."""
    typed_path = f"{data_dir}/products.parquet"
    return _read_typed_or_export(
        spark, data_dir, typed_path, schemas.PRODUCT, schemas.PRODUCTS_EXPORT
    )


def read_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sellers table."""
    typed_path = f"{data_dir}/sellers.parquet"
    return _read_typed_or_export(
        spark, data_dir, typed_path, schemas.SELLER, schemas.SELLERS_EXPORT
    )


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``product_id`` and ``price`` for products with a non-null price."""
    products = read_products(spark, data_dir)
    return products.filter(col("price").isNotNull()).select("product_id", "price")


def read_product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog's change feed."""
    return read_table(
        spark, f"{data_dir}/product_updates.parquet", schemas.PRODUCT_UPDATE
    )


def _stored_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the table's schema. This runs a Spark job, so cache it until the next write."""
    modified_at = SharedPath(spark, path).modified_at()
    if not modified_at:
        return spark.read.parquet(path).schema
    return _read_schema_cached(spark, path, modified_at)


@functools.lru_cache(maxsize=128)
def _read_schema_cached(spark: SparkSession, path: str, modified_at: int) -> StructType:
    return spark.read.parquet(path).schema


def _cast_to_field(
    field: StructField, stored_schema: StructType, path: str
) -> Column | str:
    name = (
        field.name
        if field.name in stored_schema.names
        else _FORMER_NAMES.get(field.name)
    )
    if name not in stored_schema.names:
        raise ValueError(f"{path} has no column {field.name}")
    if (name, stored_schema[name].dataType) == (field.name, field.dataType):
        return name
    if isinstance(stored_schema[name].dataType, StringType):
        return parse_text(col(name), field.dataType).alias(field.name)
    return col(name).cast(field.dataType).alias(field.name)


def _read_typed_or_export(
    spark: SparkSession,
    data_dir: str,
    typed_path: str,
    schema: StructType,
    export: Export,
    tagged: bool = False,
) -> DataFrame:
    export_path = export.table_path(data_dir)
    if (
        not SharedPath(spark, typed_path).exists()
        and SharedPath(spark, export_path).exists()
    ):
        return read_table(spark, export_path, export.schema, tagged)
    return read_table(spark, typed_path, schema, tagged)
