"""PII detection and redaction using gradient boosting over candidate spans.

High-recall patterns generate overlapping candidates. Boosted trees score each by its format and
context, and candidates are filtered by per-kind thresholds calibrated on held-out annotations.
Detection is a single expression of built-in functions, so it runs in the JVM in one scan without
a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    get,
    greatest,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from evenkeel.llm.boosting import Tree, fit_trees, probability
from evenkeel.llm.calibration import DEFAULT_THRESHOLD, find_optimal_thresholds
from evenkeel.llm.pii_candidates import KINDS, find_candidates, features
from evenkeel.llm.samples import bounded_sample, is_held_out
from evenkeel.llm.spans import let, redact, prefix_scan
from evenkeel.plans.lineage import materialize

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees and the probability threshold for each kind of PII."""

    trees: list[Tree]
    thresholds: dict[str, float]


def fit_pii_model(
    annotations: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 40,
    depth: int = 5,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Fit on ``text`` and ground-truth ``spans``, e.g. from ``generate_synthetic_annotations``.

    The trees are trained on 80% of the texts, using at most ``max_examples`` distinct feature rows.
    The rest calibrate the thresholds, with each false negative costing as much as
    ``false_negative_cost`` false positives.
    """
    candidates = annotations.select(
        "text", "spans", explode(find_candidates(col("text"))).alias("found")
    )
    is_pii = exists(
        "spans", lambda span: _span_key(span) == _span_key(candidates.found)
    )
    examples = materialize(
        candidates.select(
            is_held_out(candidates.text).alias("held_out"),
            "found.kind",
            features(candidates.found).alias("features"),
            coalesce(is_pii.cast("int"), lit(0)).alias("label"),
        )
    )
    label_counts = (
        examples.filter("NOT held_out")
        .groupBy("features")
        .agg(F.sum("label"), count("*"))
    )
    sample = (
        bounded_sample(label_counts, max_examples, "features").drop("draw").collect()
    )
    if not sample:
        raise ValueError("the annotated texts hold no candidate spans to learn from")
    trees = fit_trees(*map(np.array, zip(*sample)), n_trees, depth)
    scored = examples.filter("held_out").withColumn(
        "score", probability(col("features"), trees)
    )
    thresholds = dict(
        find_optimal_thresholds(scored, "kind", false_negative_cost).collect()
    )
    return PiiModel(trees, dict.fromkeys(KINDS, DEFAULT_THRESHOLD) | thresholds)


def find_pii_spans(text: Column, model: PiiModel) -> Column:
    """Find PII spans in the full text, as ``kind``, ``start``, ``end``, ``by_rule`` and ``score``.

    Rule-validated spans (email and IPv4 addresses, Luhn-valid cards, international phone numbers)
    are always kept with a score of 1. Other spans are kept if they meet their threshold and are not
    contained in another span. For identical offsets, the higher-scoring span is kept. Null and
    empty texts yield no spans.
    """
    kinds, cutoffs = map(list, zip(*model.thresholds.items()))
    thresholds = map_from_arrays(lit(kinds), lit(cutoffs))

    def score_candidate(candidate: Column) -> Column:
        score = when(candidate.by_rule, 1.0).otherwise(
            probability(features(candidate), model.trees)
        )
        return (
            _span_key(candidate)
            .withField("by_rule", candidate.by_rule)
            .withField("score", score)
        )

    spans = transform(find_candidates(coalesce(text, lit(""))), score_candidate)
    selected = F.filter(
        spans, lambda span: span.by_rule | (span.score >= thresholds[span.kind])
    )
    return _drop_contained_spans(selected)


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in the full ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null and empty texts, duplicate rows and all
    other columns are preserved. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        "text", redact(col("text"), find_pii_spans(col("text"), model))
    )


def _span_key(span: Column) -> Column:
    return struct(*(span[name].alias(name) for name in ("kind", "start", "end")))


def _drop_contained_spans(spans: Column) -> Column:
    """Drop spans contained in another span, unless they are rule-validated.

    Enclosing spans sort first, so a span is contained unless it ends after all preceding spans.
    """

    def with_sort_key(span: Column) -> Column:
        sort_key = array(span.start, -span.end, -span.score, -span.by_rule.cast("int"))
        return struct(sort_key.alias("order"), span.alias("span"))

    def filter_by_max_end(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span.by_rule
            | (span.end > zeroifnull(get(max_ends, i - 1))),
        )

    def drop_contained(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: filter_by_max_end(sorted_spans, max_ends),
        )

    return let(sort_array(transform(spans, with_sort_key))["span"], drop_contained)
