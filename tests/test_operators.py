"""Test the generic operators against brute-force Python reference implementations."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, count_if, desc, lit

from evenkeel.operators import components
from evenkeel.operators.bloom import BloomTable
from evenkeel.operators.components import connected_components
from evenkeel.operators.history import as_of_join
from evenkeel.operators.overlap import set_overlaps
from evenkeel.operators.quantiles import exact_percentiles
from evenkeel.operators.ranking import greatest_per_key, top_per_group
from evenkeel.operators.running import with_position, with_running_total
from tests.builders import MAX_LONG, day
from tests.comparison import assert_same_rows
from tests.inspection import session_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs span multiple tasks, like large ones."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [(key, rng.choice([5, 5, 5, rng.randint(-50, 50)])) for key in range(500)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    totals = list(itertools.accumulate(amount for _, amount in sorted_rows))
    df = spark.createDataFrame(rows, "key int, amount int")
    order_by = [desc("amount"), "key"]
    assert_same_rows(
        with_running_total(df, order_by, col("amount")),
        [(*row, i + 1, totals[i], totals[-1]) for i, row in enumerate(sorted_rows)],
    )
    assert_same_rows(
        with_position(df, order_by),
        [(*row, i + 1) for i, row in enumerate(sorted_rows)],
    )


@pytest.mark.parametrize("n_values", [1, 4, 100, 333])
def test_exact_percentiles(spark, n_values):
    rng = random.Random(n_values)
    values = sorted(rng.randint(-20, 60) for _ in range(n_values))
    histogram_df = spark.createDataFrame(
        list(Counter(values).items()), "value int, n bigint"
    )
    percentiles = range(1, 101)
    assert_same_rows(
        exact_percentiles(histogram_df, "value", "n", percentiles),
        [(pct, values[math.ceil(pct * n_values / 100) - 1]) for pct in percentiles],
    )


def test_top_per_group_with_and_without_ties(spark):
    df = spark.createDataFrame(
        [(1, 9), (1, 9), (1, 7), (1, 5), (None, 1)], "g int, v int"
    )
    assert_same_rows(
        top_per_group(df, "g", [desc("v")], 2), [(1, 9, 1), (1, 9, 2), (None, 1, 1)]
    )
    assert_same_rows(
        top_per_group(df, "g", [desc("v")], 2, keep_ties=True),
        [(1, 9, 1), (1, 9, 1), (1, 7, 2), (None, 1, 1)],
    )


def test_greatest_per_key_preserves_nulls_in_selected_row(spark):
    rows = [(1, "old", 1), (1, None, 2), (1, "undated", None), (2, "only", None)]
    df = spark.createDataFrame(rows, "key int, value string, version int")
    assert_same_rows(greatest_per_key(df, "key", ["version"]), [rows[1], rows[3]])


def test_as_of_join_includes_same_day_changes(spark):
    changes_df = spark.createDataFrame(
        [(1, None, 10), (1, day(2), None), (1, day(4), 30), (2, day(3), 50)],
        "key int, since date, value int",
    )
    expected = [(1, day(1), 10), (1, day(2), None), (1, day(4), 30), (1, day(4), 30)]
    expected += [
        (1, None, None),
        (2, day(2), None),
        (2, day(9), 50),
        (None, day(9), None),
    ]
    fact_df = spark.createDataFrame([row[:2] for row in expected], "key int, day date")
    assert_same_rows(as_of_join(fact_df, changes_df, "key", "day", "since"), expected)


def reference_components(edges):
    component_by_node = {}
    for a, b in edges:
        if a != b and None not in (a, b):
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def test_connected_components_of_chains_stars_and_cycles(
    spark, monkeypatch, no_broadcast
):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1000, 1400), 400)
    edges = [*itertools.pairwise(range(400)), *itertools.pairwise(shuffled_nodes)]
    edges += [(MAX_LONG, leaf) for leaf in range(2000, 2100)]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(130)]
    edges += [(5000, 5000), (5001, None), (1, 0), (1, 0)]
    rewire_calls = []
    rewire = components._rewire
    monkeypatch.setattr(
        components, "_rewire", lambda df: rewire_calls.append(1) or rewire(df)
    )

    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert_same_rows(result_df, reference_components(edges))
    assert len(rewire_calls) <= 2 * math.log2(400)


def test_set_overlaps_with_owners_spanning_multiple_bitmap_words(spark):
    rng = random.Random(3)
    owners = sorted([-MAX_LONG, MAX_LONG, *rng.sample(range(-(10**9), 10**9), 140)])
    item_sets = {
        owner: set(rng.sample(range(60), rng.randint(1, 8))) for owner in owners
    }
    rows = [(owner, item) for owner, items in item_sets.items() for item in items]
    assert_same_rows(
        set_overlaps(
            spark.createDataFrame(rows, "owner bigint, item int"), "owner", "item"
        ),
        [
            (a, b, len(item_sets[a] & item_sets[b]), len(item_sets[a] | item_sets[b]))
            for a, b in itertools.combinations(owners, 2)
            if item_sets[a] & item_sets[b]
        ],
    )


def test_saved_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    df = spark.range(200_000).select("id", concat(lit("bill "), "id").alias("text"))
    is_member = col("id") < 100_000
    BloomTable.build(df.filter(is_member), "text", 100_000).save(
        str(tmp_path / "filter")
    )
    loaded_filter = BloomTable.load(spark, str(tmp_path / "filter"))
    probed_df = loaded_filter.probe(df, "text", "flag")
    positive_counts = dict(probed_df.groupBy(is_member).agg(count_if("flag")).collect())
    assert positive_counts[True] == 100_000
    assert positive_counts[False] < 600
    assert loaded_filter.words.dtypes == [("word", "bigint"), ("bits", "bigint")]
