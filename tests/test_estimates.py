"""Test that approximate results stay within their documented error bounds."""

import bisect
import math
import random
import statistics
from collections import Counter

import pytest

from evenkeel.estimates import sampling, screening, sketches
from tests.builders import Order, write_data
from tests.comparison import assert_same_rows, query

REVENUES_SQL = """
    SELECT seller_id, CAST(price AS DECIMAL(24, 2)) * num_pieces_sold AS revenue
    FROM sales_orders JOIN products USING (product_id)
    WHERE revenue IS NOT NULL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    """Assert that keys match exactly and counts (the last column) are within max(5%, 2)."""
    estimates = {row[:-1]: row[-1] for row in estimated.collect()}
    assert_same_rows(estimates, [row[:-1] for row in exact])
    for *key, count in exact:
        assert abs(estimates[tuple(key)] - count) <= max(0.05 * count, 2)


def test_distinct_products(spark, data_dir):
    exact_sql = """
        SELECT if(grouping(sale_date) = 0, 'day', 'total'), sale_date,
               count(*), count(DISTINCT product_id)
        FROM sales_orders GROUP BY ROLLUP (sale_date)
    """
    assert_close_counts(
        sketches.approx_distinct_products(spark, data_dir), query(data_dir, exact_sql)
    )


def test_weekly_product_counts_read_only_stored_sketches(spark, data_dir, tmp_path):
    exact_sql = """
        SELECT seller_id, CAST(date_trunc('week', sale_date) AS DATE),
               count(DISTINCT sale_date), count(DISTINCT product_id)
        FROM sales_orders
        WHERE seller_id IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL
        GROUP BY ALL
    """
    weekly = sketches.approx_weekly_seller_products(
        spark, data_dir, str(tmp_path / "sketches")
    )
    assert_close_counts(weekly, query(data_dir, exact_sql))
    assert all(str(tmp_path) in path for path in weekly.inputFiles())


def assert_finds_heavy_products(spark, data_dir):
    rows = query(
        data_dir, "SELECT product_id FROM sales_orders WHERE product_id IS NOT NULL"
    )
    counts = Counter(row[0] for row in rows)
    n = len(rows)
    estimates = dict(sketches.approx_hot_keys(spark, data_dir).collect())
    assert {
        key for key, count in counts.items() if count >= 0.005 * n
    } <= estimates.keys()
    assert all(counts[key] >= 0.004 * n for key in estimates)
    assert all(
        abs(estimates[key] - counts[key]) <= math.ceil(0.001 * n) for key in estimates
    )


def test_hot_keys(spark, data_dir):
    assert_finds_heavy_products(spark, data_dir)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    products = [-1] * 750 + [-2] * 599 + [-3] * 50_000
    products += range(150_000 - len(products))
    random.Random(5).shuffle(products)
    orders = [Order(product_id=key) for key in products]
    assert_finds_heavy_products(spark, write_data(tmp_path, orders, n_order_files=3))


def test_revenue_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    revenues = dict(
        query(
            data_dir,
            f"SELECT seller_id, list_sort(list(revenue)) FROM ({REVENUES_SQL}) GROUP BY 1",
        )
    )
    rows = sketches.approx_revenue_percentiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(key, len(v)) for key, v in revenues.items()]
    )
    for seller, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect.bisect_left(revenues[seller], value) + 1
            max_rank = bisect.bisect_right(revenues[seller], value)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_bill_screening_has_no_false_negatives(spark, data_dir):
    exact = query(
        data_dir,
        """
        SELECT bill_raw_text, count(*) FILTER (loaded_at >= '2024-04-08') AS n_new,
               min(loaded_at) < '2024-04-08'
        FROM sales_orders WHERE bill_raw_text IS NOT NULL GROUP BY 1 HAVING n_new > 0
        """,
    )
    rows = screening.approx_seen_bills(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in exact])
    seen = {text for text, _, is_seen in exact if is_seen}
    flagged = {row.bill_raw_text for row in rows if row.maybe_seen}
    assert seen <= flagged
    assert len(flagged - seen) <= 0.02 * (len(exact) - len(seen)) + 5


def test_sampled_revenue_is_near_the_true_mean(spark, sample_dir):
    revenues = [float(row[1]) for row in query(sample_dir, REVENUES_SQL)]
    n = len(revenues)
    standard_error = statistics.pstdev(revenues) / math.sqrt(len(revenues) / 10)
    rows = [
        sampling.sampled_avg_revenue(spark, sample_dir, seed=seed).first()
        for seed in (1, 1, 2)
    ]
    assert rows[0] == rows[1] != rows[2]
    for row in rows:
        assert abs(row.n_sampled - n / 10) <= 2 * math.sqrt(n)
        assert (
            abs(row.est_avg_revenue - statistics.fmean(revenues)) <= 6 * standard_error
        )
    assert_same_rows(
        sampling.sampled_avg_revenue(spark, sample_dir, fraction=1),
        [(n, statistics.fmean(revenues), statistics.stdev(revenues) / math.sqrt(n))],
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path, empty_dir):
    data_dir = write_data(tmp_path, [Order()] * 2000, products=[(0, "a", 3)])
    n_sampled, mean, standard_error = sampling.sampled_avg_revenue(
        spark, data_dir
    ).first()
    assert 140 < n_sampled < 260 and (mean, standard_error) == (3, 0)
    assert sampling.sampled_avg_revenue(spark, empty_dir).collect() == [(0, None, None)]


def test_product_sample_is_capped_at_twenty_distinct_orders_per_product(
    spark, data_dir
):
    all_keys = set(query(data_dir, "SELECT product_id, order_id FROM sales_orders"))
    counts = Counter(product for product, _ in all_keys)
    rows = sampling.capped_product_sample(spark, data_dir).collect()
    sampled_keys = {row[:2] for row in rows}
    assert len(sampled_keys) == len(rows) and sampled_keys <= all_keys
    assert Counter(row.product_id for row in rows) == {
        key: min(n, 20) for key, n in counts.items()
    }
    assert all(row.product_orders == counts[row.product_id] for row in rows)


def test_product_sample_is_unbiased_and_deterministic_per_seed(spark, tmp_path):
    orders = [
        Order(order_id, product) for product in range(50) for order_id in range(100)
    ]
    data_dir = write_data(
        tmp_path, orders + [row for row in orders if row.order_id < 10] * 9
    )
    sample, same_seed_sample, other_seed_sample = (
        set(sampling.capped_product_sample(spark, data_dir, seed=seed).collect())
        for seed in (1, 1, 2)
    )
    assert sample == same_seed_sample != other_seed_sample
    mean_position = statistics.fmean((row.order_id + 0.5) / 100 for row in sample)
    assert abs(mean_position - 0.5) <= 1.5 / math.sqrt(len(sample))
