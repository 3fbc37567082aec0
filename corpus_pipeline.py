"""Build a training mix from a raw corpus: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the previous stage's output, and the data directory holding the labels
and benchmark. It returns the columns of the documents table and drops any extra input columns.
Every stage accepts an empty DataFrame.

    python corpus_pipeline.py run DATA_DIR --save OUTPUT_DIR
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from evenkeel.cli import main
from evenkeel.llm.credentials import fit_secret_model, redact_secrets
from evenkeel.llm.decontamination import drop_contaminated
from evenkeel.llm.mixing import mix_sources
from evenkeel.llm.quality import drop_low_quality, fit_quality_model
from evenkeel.llm.simhash import drop_near_duplicates
from evenkeel.llm.tables import (
    DOCUMENT_COLUMNS,
    read_benchmark,
    read_documents,
    read_training_labels,
)
from evenkeel.plans.lineage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the training labels and drop low-quality, null and blank texts."""
    model = fit_quality_model(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS), model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near duplicates, exact duplicates and blank texts, keeping the smallest id."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and blank texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_benchmark(spark, sf_dir)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    redacted = redact_secrets(docs.select(*DOCUMENT_COLUMNS), fit_secret_model(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per sampled document and ``epoch``. Blank texts are dropped."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
