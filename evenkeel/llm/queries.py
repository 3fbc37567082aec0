"""Queries that run each operator on its table in a data directory and return compact results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from evenkeel.llm import credentials, pii, quality
from evenkeel.llm.calibration import DEFAULT_THRESHOLD
from evenkeel.llm.decontamination import with_leaks
from evenkeel.llm.embedding_dedup import find_embedding_duplicates
from evenkeel.llm.html_text import extract_main_text
from evenkeel.llm.mixing import plan_mix
from evenkeel.llm.pii_candidates import RULE_KINDS
from evenkeel.llm.pii_examples import generate_synthetic_annotations
from evenkeel.llm.samples import is_held_out
from evenkeel.llm.simhash import find_near_duplicate_groups
from evenkeel.llm.spans import format_spans
from evenkeel.llm.tables import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_pages,
    read_training_labels,
)
from evenkeel.llm.token_counts import length_histogram
from evenkeel.llm.toxicity import flag_toxic


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's same-label near duplicates (cosine threshold 0.98) and the one to keep."""
    return find_embedding_duplicates(read_embeddings(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of the rule-based matches."""
    docs = read_documents(spark, data_dir)
    spans = credentials.find_secret_spans("text", credentials.fit_secret_model(docs))
    tagged_spans = transform(
        spans, lambda span: span.withField("by_rule", span.log_odds.isNull())
    )
    return _build_span_report(docs, tagged_spans, list(credentials.RULES))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a token length histogram, with the corpus size using each length as a context limit."""
    return length_histogram(read_documents(spark, data_dir))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the rule-based matches."""
    spans = pii.find_pii_spans(
        col("text"), pii.fit_pii_model(generate_synthetic_annotations(spark))
    )
    return _build_span_report(read_documents(spark, data_dir), spans, RULE_KINDS)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID among its near duplicates."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix sized at 150% of the corpus."""
    return plan_mix(read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read_pages(spark, data_dir).select("page_id", "url", "html")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contamination per document, with the matching benchmark items and their positions."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    leaks = col("leaks")
    return with_leaks(docs, read_benchmark(spark, data_dir)).select(
        "doc_id",
        (size(leaks) > 0).alias("contaminated"),
        size(leaks).cast("long").alias("n_items"),
        coalesce(array_max(leaks["similarity"]), lit(0.0)).alias("similarity"),
        leaks,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    model = quality.fit_quality_model(docs, read_training_labels(spark, data_dir))
    scores = docs.select("doc_id", quality.quality_score("text", model).alias("score"))
    return scores.select(*_prediction_columns(quality.MIN_SCORE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.5 and its language's threshold."""
    scores = flag_toxic(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )
    return scores.select(
        *_prediction_columns(DEFAULT_THRESHOLD), "threshold", "flagged"
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", predicted]


def _build_span_report(
    docs: DataFrame, spans: Column, rule_kinds: Sequence[str]
) -> DataFrame:
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(rule_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *map(count_spans, rule_kinds),
        sha2(format_spans(rule_spans, rule_kinds), 256).alias("base_sha256"),
        format_spans(col("spans"), rule_kinds).alias("spans"),
    )
