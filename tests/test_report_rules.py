"""Test how reports handle nulls, ties and boundaries against hand-calculated results."""

from datetime import datetime

import pytest

from evenkeel.jobs import find_jobs
from tests.builders import Order, day, write_data
from tests.comparison import assert_same_rows

JOBS = find_jobs()


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, orders, products=(), sellers=(), updates=(), **options):
        data_dir = write_data(
            tmp_path, orders, products, sellers, updates, n_order_files=2
        )
        return JOBS[name](spark, data_dir, **options)

    return run_report


def sold(day_offset, *product_ids):
    sale_date = None if day_offset is None else day(day_offset)
    return [
        Order(product_id=product_id, sale_date=sale_date) for product_id in product_ids
    ]


def test_revenue_cube_distinguishes_null_groups_from_subtotals(report):
    orders = [
        *[Order(1, 0, 7, day(0), 2)] * 2,
        Order(2, 0, None, day(0), -1),
        Order(3, 9, 7, None, 5),
        Order(4, None, 7, None, 5),
    ]
    expected = [
        ("day_seller", day(0), 7, 2, 1, 40, 20.0),
        ("day_seller", day(0), None, 1, 1, -10, -10.0),
        ("day_seller", None, 7, 2, 1, None, None),
        ("day", day(0), None, 3, 1, 30, 10.0),
        ("day", None, None, 2, 1, None, None),
        ("seller", None, 7, 4, 2, 40, 20.0),
        ("seller", None, None, 1, 1, -10, -10.0),
        ("total", None, None, 5, 2, 30, 10.0),
    ]
    assert_same_rows(report("revenue_cube", orders, [(0, "a", 10)]), expected)


def test_hot_key_turnover_breaks_ties_by_id_and_resets_after_date_gap(report):
    orders = (
        sold(0, 3, 3, 1, 2, None) + sold(1, 2, 2, 2, 3, 4) + sold(3, 2) + sold(None, 1)
    )
    expected = [(day(0), 2, 0.75, 0.0), (day(1), 1, 0.8, 0.2), (day(3), 1, 1.0, 0.0)]
    assert_same_rows(report("hot_key_turnover", orders, top_k=2), expected)


def test_skew_profile_uses_lower_median_and_top_100_keys(report):
    product_ids = [1] * 100 + [2] * 50 + [3] * 30 + [4] * 10 + [None] * 10
    orders = [
        Order(order_id, product_id, None)
        for order_id, product_id in enumerate(product_ids)
    ]
    expected = [
        ("order_id", 0, 200, 1, 1, 0.5),
        ("product_id", 10, 4, 100, 30, 0.95),
        ("seller_id", 200, 0, None, None, None),
        ("sale_date", 0, 1, 200, 200, 1.0),
    ]
    assert_same_rows(report("key_skew_profile", orders), expected)


def test_rolling_distinct_products_uses_seven_day_window(report):
    orders = sold(0, 1, 1, 2) + sold(6, 3) + sold(7, 2) + sold(8, None)
    orders += sold(20, 1) + sold(None, 9)
    expected = [
        (day(0), 2, 2, 2),
        (day(6), 3, 1, 3),
        (day(7), 2, 0, 3),
        (day(20), 1, 0, 3),
    ]
    assert_same_rows(report("rolling_distinct_products", orders), expected)


def test_quality_rules_distinguish_null_from_unmatched_keys(report):
    orders = [
        *[Order(1)] * 3,
        Order(2, None, None, None, None, None),
        Order(3, 5, 5, day(1), 0, "  "),
        Order(4, 5, num_pieces_sold=-1, bill_raw_text=""),
        Order(5, bill_raw_text="\t"),
        Order(6, loaded_at=datetime(2024, 3, 4)),
    ]
    counts = dict.fromkeys(
        ["null_product", "null_seller", "null_date", "null_pieces"], 1
    ) | {
        "missing_bill": 3,
        "unknown_product": 2,
        "unknown_seller": 1,
        "nonpositive_pieces": 2,
        "dated_after_load": 1,
        "repeated_order_id": 2,
    }
    result_df = report(
        "order_quality_report", orders, [(0, "a", None)], [(0, "a", None)]
    )
    assert_same_rows(result_df, [(rule, n, n / 8) for rule, n in counts.items()])


def test_conflicting_orders_compares_all_columns_except_loaded_at(report):
    orders = [Order(1), Order(1, loaded_at=datetime(2025, 1, 1)), *[Order(2, None)] * 2]
    orders += [
        Order(3),
        Order(3),
        Order(3, seller_id=None),
        Order(3, bill_raw_text="Bill"),
    ]
    orders += [Order(4, None, 1), Order(4, 1, None)]
    expected = [(3, 4, 3, "seller_id,bill_raw_text"), (4, 2, 2, "product_id,seller_id")]
    assert_same_rows(report("conflicting_orders", orders), expected)


def test_outliers_strictly_exceed_iqr_fence_and_require_twenty_orders(report):
    order_sizes = [1, 1, 1, 1, 2, *[3] * 9, 4, 5, 5, 10, 11, 11]
    by_product = {1: order_sizes, 2: [0, -1, None, *order_sizes[1:]], None: order_sizes}
    orders = [
        Order(7, key, num_pieces_sold=n)
        for key, sizes in by_product.items()
        for n in sizes
    ]
    assert_same_rows(report("order_size_outliers", orders), [(7, 1, 11, 2, 4)] * 2)


def test_leader_changes_compare_only_consecutive_weeks(report):
    sales = [
        (2, 0, 5),
        (1, 6, 5),
        (1, 7, 9),
        (1, 8, -4),
        (2, 13, 6),
        (None, 8, 99),
        (3, 21, 1),
    ]
    orders = [
        Order(1, 0, seller_id, day(offset), pieces)
        for seller_id, offset, pieces in sales
    ]
    assert_same_rows(report("weekly_leader_changes", orders), [(0, day(7), 2, 6, 1, 5)])


def test_price_period_starts_on_effective_date_and_ends_on_delete(report):
    updates = [(1, 0, day(2), "a", 99, None), (2, 0, day(2), "a", 7, None)]
    updates += [(3, 0, day(3), "renamed", 7, False), (4, 0, day(5), None, None, True)]
    orders = sold(1, 0) + sold(2, 0) + sold(4, 0, 0, 8) + sold(5, 0) + sold(None, 0)
    result_df = report(
        "price_period_sales", orders, [(0, "a", 10)], updates=updates
    ).drop("valid_to")
    assert_same_rows(result_df, [(0, None, 10, 1, 1, 10), (0, day(2), 7, 3, 3, 21)])


def test_arrival_delay_is_measured_in_calendar_days(report):
    orders = (
        sold(1, 0) + sold(None, 0) + [Order(loaded_at=datetime(2024, 3, 4, 23, 59))] * 2
    )
    orders += [Order(loaded_at=datetime(2024, 3, 5))]
    expected = [(-1, 1, 0.25), (0, 2, 0.75), (1, 1, 1.0)]
    assert_same_rows(report("late_arrival_profile", orders), expected)


def test_tied_orders_share_running_totals(report):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 5, 1)
    rows = [(9, 0, early, 5), (1, 0, late, None), (1, 0, late, -2), (2, 0, late, 1)]
    rows += [(3, None, early, None), (4, None, late, 4)]
    metrics = [(1, 5, None), (3, 3, early), (3, 3, early), (4, 4, late)]
    metrics += [(1, 0, None), (2, 4, early)]
    orders = [Order(i, key, num_pieces_sold=n, loaded_at=ts) for i, key, ts, n in rows]
    assert_same_rows(
        report("order_running_totals", orders), map(tuple.__add__, rows, metrics)
    )
