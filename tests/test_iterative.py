"""Test centrality and seller effects against plain Python reference implementations."""

import math
import statistics
from collections import Counter

import pytest

from evenkeel.models.seller_behaviour import seller_effects
from evenkeel.network.centrality import product_seller_centrality
from tests.builders import read_stored_orders
from tests.comparison import assert_same_rows


def orders_with_non_null_keys(data_dir):
    return [
        row
        for row in read_stored_orders(data_dir)
        if None not in (row.product_id, row.seller_id)
    ]


def reference_pagerank(orders, n_steps):
    edges = [(("product", row.product_id), ("seller", row.seller_id)) for row in orders]
    edges += [(target, source) for source, target in edges]
    degree = Counter(source for source, _ in edges)
    scores = {node: 1 / len(degree) for node in degree}
    for _ in range(n_steps):
        contributions = Counter()
        for source, target in edges:
            contributions[target] += scores[source] / degree[source]
        scores = {
            node: 0.15 / len(degree) + 0.85 * contributions[node] for node in degree
        }
    return [(*node, score) for node, score in scores.items()]


def reference_seller_effects(orders, n_passes):
    orders = [row for row in orders if (row.num_pieces_sold or 0) > 0]
    log_quantities = [math.log(row.num_pieces_sold) for row in orders]
    mean = statistics.fmean(log_quantities or [0])
    products = [row.product_id for row in orders]
    sellers = [row.seller_id for row in orders]

    def fit_effects(keys, other_keys, other_effects):
        counts, effects = Counter(keys), Counter()
        for key, other_key, log_quantity in zip(keys, other_keys, log_quantities):
            effects[key] += (log_quantity - mean - other_effects[other_key]) / (
                counts[key] + 5
            )
        return effects

    effects = Counter()
    for _ in range(n_passes):
        effects = fit_effects(
            sellers, products, fit_effects(products, sellers, effects)
        )
    return [(seller, n, effects[seller]) for seller, n in Counter(sellers).items()]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_centrality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_pagerank(orders_with_non_null_keys(data_dir), 20)
    assert_same_rows(product_seller_centrality(spark, data_dir), expected)


@pytest.mark.parametrize("n_steps", [1, 2, 5])
def test_centrality_with_broadcast_disabled(spark, awkward_dir, no_broadcast, n_steps):
    expected = reference_pagerank(orders_with_non_null_keys(awkward_dir), n_steps)
    assert_same_rows(product_seller_centrality(spark, awkward_dir, n_steps), expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_seller_effects(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        seller_effects(spark, data_dir),
        reference_seller_effects(orders_with_non_null_keys(data_dir), 10),
    )


def test_seller_effects_with_broadcast_disabled(spark, awkward_dir, no_broadcast):
    expected = reference_seller_effects(orders_with_non_null_keys(awkward_dir), 3)
    assert_same_rows(seller_effects(spark, awkward_dir, n_passes=3), expected)
