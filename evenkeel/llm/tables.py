"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.llm.samples import is_held_out

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, which has the columns in ``DOCUMENT_COLUMNS``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``quality`` and ``toxic`` (0 or 1) for the labelled subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout set."""
    return read_labels(spark, data_dir).filter(~is_held_out(col("doc_id")))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table (``vec_id``, ``embedding``, ``label``)."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages (``page_id``, ``url``, ``html``)."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")
