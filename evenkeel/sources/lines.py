"""Read exports as one row per line, so errors can be reported by file name and line number."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import materialize
from evenkeel.sources.filesystem import SharedPath
from evenkeel.sources.schemas import CSV_LINE, Export
from evenkeel.sources.tables import read_table


def read_export_lines(spark: SparkSession, data_dir: str, export: Export) -> DataFrame:
    """Read the export's raw lines from Parquet, falling back to its CSV files."""
    table_path = export.lines_path(data_dir)
    csv_path = export.csv_path(data_dir)
    if (
        not SharedPath(spark, table_path).exists()
        and SharedPath(spark, csv_path).exists()
    ):
        return read_numbered_lines(spark, csv_path)
    return read_table(spark, table_path, CSV_LINE)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory with 1-based line numbers per file, including blank lines.

    Large files are split across tasks. Each task numbers the lines in its own block, and those
    numbers are then offset by the line count of the file's preceding blocks.
    """
    lines = materialize(
        spark.read.text(path).select(
            monotonically_increasing_id().alias("line_id"),
            col("_metadata.file_name").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            col("value").alias("line_text"),
        )
    )
    last_line_no = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = materialize(
        lines.groupBy("file_name", "block").agg(
            (last_line_no - F.max("line_id")).alias("shift")
        )
    )
    joined = lookup_join(lines, offsets, ["file_name", "block"])
    return joined.withColumn("line_no", col("line_id") + col("shift")).select(
        *CSV_LINE.names
    )
