"""Parse and validate a sales export, read from CSV files or a table of raw lines.

A valid number is ASCII digits with an optional sign, and a valid date is a calendar date in
YYYY-MM-DD format. Leading and trailing spaces are ignored. Each line is validated independently,
without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from evenkeel.functions.parsing import with_optimizer_barrier, parse_text
from evenkeel.functions.predicates import is_blank
from evenkeel.sources.csv_files import IS_WELL_FORMED, split_lines
from evenkeel.sources.lines import read_export_lines
from evenkeel.sources.schemas import CSV_LINE, SALE, SALES_EXPORT
from evenkeel.sources.tables import write_table
from evenkeel.sources.workspace import resolve_output_folder

# Nullable fields that must be valid when present, in validation order.
_OPTIONAL_FIELDS = ("product_id", "seller_id", "sale_date", "num_pieces_sold")


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse each six-field line into a typed row. Invalid values become null; the row is kept."""
    well_formed = split_lines(lines, SALE).filter(IS_WELL_FORMED)
    return well_formed.select("line_id", *map(_parse_field, SALE.names))


def validate_sales_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the data lines into typed accepted rows and rejected lines with their ``reason``."""
    parsed = with_optimizer_barrier(struct(*map(_parse_field, SALE.names)))
    reason = (
        when(is_blank(col("line_text")), "blank")
        .when(~col(IS_WELL_FORMED), "field_count")
        .when(isnull("typed.order_id"), "order_id")
    )
    for name in _OPTIONAL_FIELDS:
        reason = reason.when(isnotnull(name) & isnull(f"typed.{name}"), name)
    validated = (
        split_lines(lines, SALE)
        .withColumn("typed", parsed)
        .withColumn("reason", reason)
    )
    accepted = validated.filter(isnull("reason")).select("line_id", "typed.*")
    rejected = validated.filter(isnotnull("reason")).select(*CSV_LINE.names, "reason")
    return accepted, rejected


def typed_sales_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the sales export to its schema and write it, replacing invalid values with null."""
    parsed = parse_sales_lines(read_export_lines(spark, data_dir, SALES_EXPORT))
    return write_table(parsed, resolve_output_folder(spark, output_dir, "typed-sales"))


def sales_csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid sales lines to ``accepted`` and the rest to ``quarantine``; return the latter."""
    base_dir = resolve_output_folder(spark, output_dir, "validated-sales")
    accepted, rejected = validate_sales_lines(
        read_export_lines(spark, data_dir, SALES_EXPORT)
    )
    write_table(accepted, f"{base_dir}/accepted")
    return write_table(rejected, f"{base_dir}/quarantine")


def _parse_field(name: str) -> Column:
    return parse_text(col(name), SALE[name].dataType).alias(name)
