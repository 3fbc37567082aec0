"""Shared fixtures for the corpus tests."""

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, document_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to a realistic dataset with 10,000 documents."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    """A DataFrame of edge-case documents.

    Covers nulls in every column, blank and very long texts, duplicate rows and ids, and
    conflicting column names.
    """
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_conflicting_columns(document_rows(spark, EDGE_CASE_ROWS)).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return document_rows(spark, [])
