"""Test the physical plan properties that determine job scalability."""

import re

import pytest

from evenkeel.jobs import find_jobs
from tests.inspection import get_physical_plan

JOBS = find_jobs()
REPORTS = [
    name for name, job in JOBS.items() if job.__module__.startswith("evenkeel.reports")
]
BILL_TEXT_REPORTS = {"conflicting_orders", "order_quality_report"} | {
    name for name in REPORTS if "bill" in name
}
AVERAGE_REPORTS = ("avg_order_revenue", "seller_target_share")

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda name: get_physical_plan(JOBS[name](spark, awkward_dir))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_equi_joins_avoid_python_udfs_and_prune_bill_text(plan, name):
    plan_text = plan(name)
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan_text)
    assert ("bill_raw_text" in plan_text) == (name in BILL_TEXT_REPORTS)


@pytest.mark.parametrize(
    "name",
    [
        *AVERAGE_REPORTS,
        *(f"{name}_shuffle" for name in AVERAGE_REPORTS),
        "revenue_cube",
    ],
)
def test_orders_are_aggregated_before_join(plan, name):
    plan_text = plan(name)
    assert plan_text.index("SortMergeJoin") < plan_text.index(
        "partial_sum(num_pieces_sold"
    )


def test_requested_join_strategies_are_used(plan):
    assert "SortMergeJoin" in plan("seller_target_share_shuffle")
    assert "SortMergeJoin" not in plan("seller_target_share_broadcast")
    assert re.search(
        r"SortMergeJoin \[product_id#\w+, _salt", plan("avg_order_revenue_hot_keys")
    )


@pytest.mark.parametrize("name", ["seller_standings", "seller_standings_as_coded"])
def test_standings_use_one_scan_one_sort_and_no_join(plan, name):
    plan_text = plan(name)
    assert (
        plan_text.count("FileScan"),
        plan_text.count("Sort ["),
        plan_text.count("Join"),
    ) == (1, 1, 0)


def test_product_filter_is_pushed_down(plan):
    assert "EqualTo(product_id,0)" in plan("seller_standings_one_product")


def test_hot_keys_avoids_global_sort(plan):
    assert "TakeOrderedAndProject(limit=100" in plan("hot_keys")


@pytest.mark.parametrize(
    "name", ["daily_top_products", "hot_key_turnover", "capped_product_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*, Partial", plan(name))
