"""Tests for SimHash grouping against reference fingerprints and an all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from evenkeel.llm.queries import simhash_near_duplicates
from evenkeel.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    document_rows,
    documents,
    replace_words,
    prose,
    reference_component_ids,
)


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_component_ids(len(fingerprints), edges)


def test_groups_match_all_pairs_reference(spark, tmp_path, no_broadcast):
    original = prose(1, 600)
    texts = [
        None,
        "",
        " \x0b",
        "One",
        "one\ttwo",
        "ONE  two",
        "É",
        "é",
        "a\xa0b\x1fc",
        "a b c d",
    ]
    texts += [replace_words(original, n * 5, n * 9) for n in range(60)] + [
        original
    ] * 30
    texts += map(prose, range(2, 40))
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = reference_components(fingerprints, 2)
    assert len(set(component_ids)) < len(set(fingerprints))
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        simhash_near_duplicates(spark, str(tmp_path)),
        [
            (n, f"{fingerprints[n]:016x}", component)
            for n, component in enumerate(component_ids)
        ],
    )


@pytest.mark.parametrize("max_distance", range(5))
def test_edges_respect_max_distance_and_match_reference_components(spark, max_distance):
    rng = random.Random(max_distance)
    values = [2**63]
    for _ in range(120):
        values.append(
            rng.choice(values)
            ^ sum(2**b for b in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = sorted(set(values))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame([(value,) for value in signed], "node long")
    edges = [
        tuple(map(signed.index, r))
        for r in build_fingerprint_edges(nodes, max_distance).collect()
    ]
    assert all(
        (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        for a, b in edges
    )
    assert reference_component_ids(len(fingerprints), edges) == reference_components(
        fingerprints, max_distance
    )


def test_assigns_groups_to_edge_case_rows(odd_docs):
    assert_same_rows(
        find_near_duplicate_groups(odd_docs).select("doc_id", "component_id"),
        [
            (1, 1),
            (2, 1),
            (3, 1),
            (None, None),
            *((n, n) for n in (5, 5, 5, 6, 6, 7, 8, 9)),
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark, odd_docs):
    duplicates = document_rows(spark, [(None, prose(2)), (4, prose(3).upper())])
    deduplicated = drop_near_duplicates(
        odd_docs.unionByName(duplicates, allowMissingColumns=True)
    )
    assert deduplicated.columns == odd_docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"), [(n,) for n in (None, 1, 4, 5, 6, 7, 8, 9)]
    )
    assert deduplicated.filter("doc_id = 6").first().text == prose(4)


def test_handles_empty_input(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
