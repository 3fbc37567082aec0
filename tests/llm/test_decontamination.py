"""Tests for the sliding-window contamination search against a brute-force reference."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import inline

from evenkeel.llm.decontamination import LeakRule, drop_contaminated, with_leaks
from evenkeel.llm.queries import benchmark_leaks
from evenkeel.llm.window_index import WindowIndex
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, prose, table_rows

PROMPT = "Choose the best of the following answers to this question. "
BENCHMARK_ITEMS = [PROMPT * (n % 2) + prose(100 + n, 15 + 4 * n) for n in range(12)]


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def found(docs, items, rule=LeakRule()):
    return with_leaks(docs, items, rule).select("doc_id", inline("leaks"))


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def reference_leaks(texts):
    bags = [Counter(shingles(item)) for item in BENCHMARK_ITEMS]
    item_freq = Counter(shingle for bag in bags for shingle in bag)

    def sum_weights(bag):
        return sum(
            n * math.ceil(64 / (1 + math.log(item_freq[key]))) for key, n in bag.items()
        )

    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, bag in enumerate(bags):
            windows = (
                Counter(doc_shingles[i : i + bag.total()])
                for i in range(len(doc_shingles))
            )
            max_similarity = max(
                sum_weights(window & bag) for window in windows
            ) / sum_weights(bag)
            if max_similarity >= 0.8:
                yield doc_id, item_id, max_similarity


@pytest.fixture(scope="module")
def planted():
    rng, texts = random.Random(1), []
    for n in range(150):
        item = rng.choice(BENCHMARK_ITEMS)
        positions = rng.sample(range(item.count(" ") + 1), n % 4)
        texts.append(
            f"{prose(n, n % 30)} {replace_words(item, *positions)} {prose(-n, n % 7)}"
        )
    return texts + [PROMPT + prose(n, 40) for n in range(20)]


def test_max_radius_matches_reference_with_sharded_index(spark, planted):
    rule = LeakRule(radius=64, index_shingles=200)
    leaks = found(
        documents(spark, planted), benchmark(spark, enumerate(BENCHMARK_ITEMS)), rule
    )
    assert_same_rows(
        leaks.select("doc_id", "item_id", "similarity"), reference_leaks(planted)
    )


def test_default_radius_has_high_recall_and_no_false_positives(spark, planted):
    leaks = found(
        documents(spark, planted), benchmark(spark, enumerate(BENCHMARK_ITEMS))
    ).collect()
    actual = {row[:2] for row in leaks}
    expected = {row[:2] for row in reference_leaks(planted)}
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 60


@pytest.mark.parametrize("radius", [0, 7, 8, 15, 20])
def test_index_finds_all_fingerprints_within_hamming_radius(radius):
    rng = random.Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(50)], np.uint64)
    ones = np.ones(50, np.int16)
    index = WindowIndex(
        list(range(50)), np.arange(50), fingerprints, ones, ones, radius
    )
    interleaved_bits = [byte * 8 + bit for bit in range(8) for byte in range(8)]
    probes = fingerprints ^ np.array(
        [sum(2**b for b in interleaved_bits[:n]) for n in range(50)], np.uint64
    )
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(index.near(probes, np.zeros(50, np.int64)), expected)


def test_leak_spans_for_short_and_edge_case_items(spark):
    item = "Déjà vu, said the seven tired owls"
    items = [(1, item), (1, item), (None, "Two words"), (2, None), (3, "?!")]
    texts = [
        "🧾 DÉJÀ—vu said\nthe seven, tired owls! " + item,
        "two WORDS.",
        "just two words here",
    ]
    leaks = found(documents(spark, texts + item.split(",")), benchmark(spark, items))
    assert_same_rows(leaks, [(0, 1, 1.0, 2, 36), (1, None, 1.0, 0, 9)])


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(row):
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].lower()), ""])

    items = list(map(normalize_text, table_rows(sample_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in table_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"), expected
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    items = benchmark(spark, [(1, prose(2)[:200]), (2, prose(5, 150_000)[-300:])])
    clean = drop_contaminated(odd_docs, items)
    assert clean.columns == odd_docs.columns
    assert_same_rows(
        clean.select("doc_id"),
        [row[:1] for row in EDGE_CASE_ROWS if row[0] not in (5, 7)],
    )
    assert drop_contaminated(odd_docs, items.limit(0)).count() == len(EDGE_CASE_ROWS)
    assert drop_contaminated(no_docs, items).collect() == []
