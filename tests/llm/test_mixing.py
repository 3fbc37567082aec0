"""Tests for source mixing: hand-computed targets and weighted sampling properties."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from evenkeel.llm.mixing import MixConfig, mix_sources, plan_mix
from evenkeel.llm.queries import source_mix
from tests.comparison import assert_same_rows
from tests.inspection import session_settings
from tests.llm.corpus import EDGE_CASE_ROWS, document_rows


def targets(plan):
    return {row.source: row.target for row in plan}


def assert_near_targets(plan):
    for source, target in targets(plan).items():
        rows = [row for row in plan if row.source == source and row.size]
        sizes = [row.size for row in rows]
        assert abs(sum(row.taken for row in rows) - target) <= max(sizes, default=0) / 2
        assert all(row.source_size == sum(sizes) for row in rows)
        assert all(row.n_copies - target // sum(sizes) in (0, 1) for row in rows)
        assert all(row.taken == row.size * row.n_copies <= 2 * row.size for row in rows)


def test_redistributes_excess_budget_from_capped_sources(spark, no_broadcast):
    n_docs = {"B": 10, "a": 35, "é": 55, None: 100}
    sources = [source for source, n in n_docs.items() for _ in range(n)]
    rows = [
        (n, "one\ttwo\x0bthree\xa0three", None, source)
        for n, source in enumerate(sources)
    ]
    plan = plan_mix(document_rows(spark, rows)).collect()
    # A 900-word budget split 5:2:1:5 caps "B" at 60; the remaining 840 put "a" exactly at its cap.
    assert targets(plan) == {"B": 60, "a": 210, "é": 105, None: 525}
    assert_near_targets(plan)


def test_sample_mix_meets_targets_regardless_of_partitioning(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    assert sum(targets(plan).values()) == pytest.approx(
        1.5 * sum(row.size for row in plan)
    )
    assert_near_targets(plan)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(source_mix(spark, sample_dir), plan)


def test_sampling_probabilities_follow_quality_weights(spark):
    docs = document_rows(spark, [(n, "word", None, "web") for n in range(20_000)])
    quality = when(col("doc_id") % 2 == 0, 0.8).otherwise(0.2)
    plan = plan_mix(docs, MixConfig({"web": 1}, budget=0.4), quality).collect()
    excluded = Counter(row.doc_id % 2 for row in plan if not row.taken)
    assert excluded.total() == 12_000
    # With a shared threshold, 4x the weight raises the exclusion probability to the fourth power.
    assert excluded[0] / 10_000 == pytest.approx((excluded[1] / 10_000) ** 4, abs=0.03)


def test_mix_matches_plan_for_edge_cases(odd_docs):
    plan = plan_mix(odd_docs).collect()
    assert len(plan) == len(EDGE_CASE_ROWS)
    assert len({row.n_copies for row in plan if row.doc_id == 5}) == 1
    assert all(
        row.taken == row.n_copies == 0 for row in plan if row.doc_id in (1, 2, 3)
    )
    mixed = mix_sources(odd_docs.withColumn("epoch", lit("extra")))
    assert mixed.columns == [*odd_docs.columns, "epoch"]
    assert_same_rows(
        mixed.select("doc_id", "epoch"),
        [(row.doc_id, n + 1) for row in plan for n in range(row.n_copies)],
    )


def test_handles_empty_input(no_docs):
    assert plan_mix(no_docs).collect() == []
