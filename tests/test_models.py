"""Test that models beat baselines on holdout data, avoid data leakage and handle edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from evenkeel.models import DEFAULT_CUTOFF
from evenkeel.models.anomalies import order_anomaly_scores
from evenkeel.models.forecast import seller_daily_forecast
from evenkeel.models.order_size import order_pieces_model
from evenkeel.models.recommendations import recommend, seller_product_recommendations
from evenkeel.models.resale import product_resale_model
from evenkeel.models.segments import product_segments
from tests.builders import Order, read_stored_orders, copy_data_with_orders, write_data
from tests.comparison import assert_same_rows, query

# Per model: SQL for the expected leading columns, and bounds for the prediction column after them.
FACTS_AND_RANGES = {
    order_pieces_model: (
        """
        SELECT order_id, product_id, seller_id, sale_date, num_pieces_sold
        FROM sales_orders JOIN products USING (product_id)
        WHERE seller_id IS NOT NULL AND price > 0 AND sale_date >= '2024-04-08'
        """,
        (1e-9, 1e12),
    ),
    seller_daily_forecast: (
        """
        SELECT seller_id, sale_date, count(order_id)
        FROM (SELECT seller_id, DATE '2024-04-08' + CAST(unnest(range(14)) AS INT) AS sale_date
              FROM sellers)
        LEFT JOIN sales_orders USING (seller_id, sale_date)
        GROUP BY ALL
        """,
        (0, 1e6),
    ),
    product_resale_model: (
        """
        SELECT product_id, count(*) FILTER (sale_date < '2024-04-08') AS n_before,
               bool_or(sale_date BETWEEN '2024-04-08' AND '2024-04-21')
        FROM sales_orders WHERE product_id IS NOT NULL GROUP BY ALL HAVING n_before > 0
        """,
        (0, 1),
    ),
    product_segments: (
        """
        SELECT product_id, price, count(*), avg(num_pieces_sold)
        FROM sales_orders JOIN products USING (product_id)
        WHERE price > 0 AND num_pieces_sold > 0 GROUP BY ALL
        """,
        (0, 7),
    ),
    order_anomaly_scores: (
        "SELECT order_id, product_id, seller_id, sale_date, num_pieces_sold FROM sales_orders",
        (1e-9, 1e12),
    ),
}


def is_history(order):
    return order.sale_date is not None and order.sale_date < DEFAULT_CUTOFF


def rms(errors):
    return math.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module")
def other_future_dir(sample_dir, tmp_path_factory):
    """Copy the sample data, duplicating non-training orders and changing their quantities."""
    orders = read_stored_orders(sample_dir)
    holdout = [
        row._replace(num_pieces_sold=999) for row in orders if not is_history(row)
    ]
    output_dir = tmp_path_factory.mktemp("other-future")
    return copy_data_with_orders(
        sample_dir, output_dir, [*filter(is_history, orders), *holdout, *holdout]
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", FACTS_AND_RANGES)
def test_rows_match_sql_and_predictions_are_in_range(
    spark, request, no_broadcast, job, tables
):
    data_dir = request.getfixturevalue(tables)
    sql, (low, high) = FACTS_AND_RANGES[job]
    expected = query(data_dir, sql)
    rows = job(spark, data_dir).collect()
    n_columns = len(expected[0]) if expected else 0
    assert_same_rows([row[:n_columns] for row in rows], expected)
    assert all(low <= row[n_columns] <= high for row in rows)


def test_order_sizes(spark, sample_dir, other_future_dir):
    ((training_mean,),) = query(
        sample_dir,
        """
        SELECT avg(ln(num_pieces_sold)) FROM sales_orders JOIN products USING (product_id)
        WHERE sale_date < '2024-04-08' AND num_pieces_sold > 0 AND price > 0
        """,
    )
    predictions = order_pieces_model(spark, sample_dir)
    labeled = predictions.filter("num_pieces_sold > 0").select(
        "num_pieces_sold", "predicted_pieces"
    )
    y_true, y_pred = np.log(labeled.collect()).T
    assert rms(y_true - y_pred) <= 0.8 * rms(y_true - training_mean)
    assert_same_rows(
        order_pieces_model(spark, other_future_dir).drop("num_pieces_sold"),
        predictions.drop("num_pieces_sold").collect() * 2,
    )


def test_forecast(spark, sample_dir, other_future_dir):
    training_counts = Counter(
        row.seller_id for row in read_stored_orders(sample_dir) if is_history(row)
    )
    forecast = seller_daily_forecast(spark, sample_dir)
    rows = forecast.collect()
    baseline_rmse = rms(
        [row.actual_orders - training_counts[row.seller_id] / 70 for row in rows]
    )
    assert (
        rms([row.actual_orders - row.forecast_orders for row in rows])
        <= 0.8 * baseline_rmse
    )
    assert {
        row.forecast_orders for row in rows if row.seller_id not in training_counts
    } == {0}
    assert_same_rows(
        seller_daily_forecast(spark, other_future_dir).drop("actual_orders"),
        forecast.drop("actual_orders"),
    )


def test_resale_probabilities(spark, sample_dir, other_future_dir):
    predictions = product_resale_model(spark, sample_dir)
    labels, probabilities = np.array(
        predictions.select("sold_again", "probability").collect()
    ).T
    concordance = np.sign(
        probabilities[labels == 1][:, None] - probabilities[labels == 0]
    )
    assert (concordance.mean() + 1) / 2 >= 0.7
    assert abs(probabilities.mean() - labels.mean()) <= 0.1
    assert_same_rows(product_resale_model(spark, other_future_dir), predictions)


def test_recommendations(spark, sample_dir, other_future_dir):
    training = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_stored_orders(sample_dir):
        if None not in (row.seller_id, row.product_id, row.sale_date):
            (training if is_history(row) else holdout)[row.seller_id].add(
                row.product_id
            )
    catalog = set().union(*training.values())
    expected_random_hits = sum(
        10 * len(holdout[seller] & (catalog - sold)) / len(catalog - sold)
        for seller, sold in training.items()
    )
    rows = seller_product_recommendations(spark, sample_dir).collect()
    assert Counter(row.seller_id for row in rows) == dict.fromkeys(training, 10)
    assert all(row.product_id in catalog - training[row.seller_id] for row in rows)
    assert (
        sum(row.product_id in holdout[row.seller_id] for row in rows)
        >= 8 * expected_random_hits
    )
    assert_same_rows(seller_product_recommendations(spark, other_future_dir), rows)


def test_old_sales_retain_positive_weight(spark, tmp_path):
    old_sale_date = DEFAULT_CUTOFF - timedelta(days=3000)
    sales = [(1, 10), (1, 20), (2, 20), (3, 20), (3, 20)]
    data_dir = write_data(tmp_path, [Order(1, *sale, old_sale_date) for sale in sales])
    first, second = sorted(seller_product_recommendations(spark, data_dir).collect())
    assert (first.product_id, second.product_id) == (3, 2)
    assert first.score > second.score > 0


def test_recommendations_match_exact_top_k_of_unsold_products(
    spark, no_broadcast, empty_dir
):
    rng = random.Random(6)
    item_sets = {seller: set(rng.sample(range(25), 6)) for seller in range(12)}
    item_sets |= {20: {99}, 21: set(range(1, 25)), 22: {*range(25), 98}, 23: {98}}
    weights = {
        (seller, item): rng.randint(1, 3)
        for seller in item_sets
        for item in item_sets[seller]
    }
    popularity = Counter()
    for (_, item), weight in weights.items():
        popularity[item] += weight
    ranking = sorted(popularity, key=lambda item: (-popularity[item], item))

    expected = []
    for seller, sold in item_sets.items():
        jaccard = {
            key: len(sold & other) / len(sold | other)
            for key, other in item_sets.items()
        }
        neighbours = sorted(
            jaccard.keys() - {seller}, key=lambda key: (-jaccard[key], key)
        )[:2]
        scores = {
            item: sum(
                round(jaccard[key] * weights.get((key, item), 0) * 1e6)
                for key in neighbours
            )
            / 1e6
            or float(-rank)
            for rank, item in enumerate(ranking, start=1)
            if item not in sold
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:5]
        expected += [
            (seller, item, scores[item], rank) for rank, item in enumerate(top_items, 1)
        ]

    demand = spark.createDataFrame(
        [(*pair, float(weight)) for pair, weight in weights.items()],
        "seller_id bigint, product_id bigint, weight double",
    )
    assert_same_rows(recommend(demand, n_suggestions=5, n_neighbours=2), expected)
    assert seller_product_recommendations(spark, empty_dir).isEmpty()


def test_segments_are_compact_converged_and_deterministic(spark, sample_dir):
    rows = product_segments(spark, sample_dir).collect()
    log_features = np.log(np.array([row[1:4] for row in rows], dtype=float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.97
    assert (
        np.square(points - centroids[segments]).sum() <= 0.35 * np.square(points).sum()
    )
    assert_same_rows(product_segments(spark, sample_dir), rows)


def test_identical_products_share_one_segment(spark, tmp_path):
    products = [(key, "a", "0.30") for key in range(7)]
    data_dir = write_data(
        tmp_path, [Order(product_id=key) for key in range(7)], products
    )
    assert [row.segment for row in product_segments(spark, data_dir).collect()] == [
        0
    ] * 7


def test_injected_anomalies_rank_high_with_expected_reason(spark, sample_dir, tmp_path):
    orders = read_stored_orders(sample_dir)
    inlier = next(
        row for row in orders if row[1:3] == (0, 0) and 8 < row.num_pieces_sold < 14
    )
    # Synthetic orders, each anomalous in exactly one feature.
    anomalies = {
        "size": inlier._replace(order_id=-1, num_pieces_sold=900_000),
        "delay": inlier._replace(
            order_id=-2, loaded_at=inlier.loaded_at + timedelta(days=400)
        ),
        "bill": inlier._replace(order_id=-3, bill_raw_text="x" * 500_000),
    }
    data_dir = copy_data_with_orders(
        sample_dir, tmp_path, [*orders, *anomalies.values()]
    )
    rows = sorted(
        order_anomaly_scores(spark, data_dir).collect(), key=lambda row: row.place
    )

    rank_by_score = {
        row.score: rank for rank, row in reversed(list(enumerate(rows, start=1)))
    }
    assert len(rows) == len(orders) + 3
    assert all(row.place == rank_by_score[row.score] for row in rows)
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )
    top_reasons = {row.order_id: row.main_reason for row in rows[: len(rows) // 50]}
    assert {
        reason: top_reasons.get(row.order_id) for reason, row in anomalies.items()
    } == {reason: reason for reason in anomalies}
    assert inlier.order_id not in top_reasons
