"""Test that salting distributes hot keys across partitions without changing join results."""

import shutil
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, date_add, lit, spark_partition_id, when

from evenkeel.estimates.sampling import sampled_avg_revenue
from evenkeel.operators import joins
from evenkeel.operators.history import as_of_join
from evenkeel.operators.joins import JoinStrategy, lookup_join
from evenkeel.operators.skew import SALT, SaltingPlan, salted_join
from evenkeel.reports.hot_products import hot_keys, salted_sales
from tests.builders import Order, day, read_stored_orders, write_data
from tests.comparison import assert_same_rows
from tests.inspection import get_physical_plan, session_settings

KEYS = st.lists(
    st.sampled_from([None, "1", "1", "1", "1-2", "2", "3", ""]), max_size=25
)
FIXED_PARTITIONS = {"spark.sql.adaptive.enabled": "false"}


def largest_task_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    KEYS, KEYS, st.integers(0, 9), st.integers(1, 5), st.sampled_from(["inner", "left"])
)
@example(["1"] * 20 + ["1-2"], ["1", "1-2"], 1, 3, "inner")
@example([None] * 5 + ["1"], [None, "1"], 1, 3, "left")
@example(["1", "1", "2", "2", "3", "3"], ["2", "2", "3"], 2, 4, "left")
@example([], ["1"], 1, 1, "inner")
def test_salted_join_matches_unsalted_join(
    spark, fact_keys, dimension_keys, top_k, n_salts, how
):
    fact_df = spark.createDataFrame(list(enumerate(fact_keys)), "salt int, key string")
    dim_df = spark.createDataFrame(
        list(enumerate(dimension_keys)), "cnt int, key string"
    )
    salted_df = SaltingPlan.fixed(fact_df, "key", top_k, n_salts).join(
        fact_df, dim_df, how
    )
    expected_df = fact_df.join(dim_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert_same_rows(salted_df, expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("strategy", JoinStrategy)
def test_strategies_match_plain_join_on_composite_key(spark, strategy, how):
    keys = [(1, "x")] * 9 + [(1, "y"), (1, None), (None, "x"), (2, "x")]
    fact_df = spark.createDataFrame(
        [(*key, {"n": n}) for n, key in enumerate(keys)],
        "a int, b string, tags map<string,int>",
    )
    dim_df = spark.createDataFrame(
        [(1, "x", 5), (1, None, 6)], "a bigint, b string, v int"
    )
    joined_df = lookup_join(fact_df, dim_df, ["a", "b"], how, strategy)
    assert_same_rows(
        joined_df.select("tags.n", "v"),
        fact_df.join(dim_df, ["a", "b"], how).select("tags.n", "v"),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_balances_partitions(spark, no_broadcast, hot_key):
    fact_df = spark.range(40_000).withColumn(
        "key", when(col("id") < 38_000, hot_key).otherwise(col("id"))
    )
    dim_df = spark.range(40_000).toDF("key")
    with session_settings(spark, FIXED_PARTITIONS):
        assert largest_task_share(fact_df.join(dim_df, "key", "left")) > 0.95
        assert largest_task_share(salted_join(fact_df, dim_df, "key", "left")) < 0.22


def test_salted_join_distributes_duplicates_without_row_id(spark, no_broadcast):
    duplicates_df = spark.range(6400, numPartitions=64).select(
        (col("id") * 0).alias("key")
    )
    with session_settings(spark, FIXED_PARTITIONS):
        joined_df = salted_join(duplicates_df, spark.range(10).toDF("key"), "key")
        assert joined_df.count() == 6400
        assert largest_task_share(joined_df) < 0.3


def test_as_of_join_balances_partitions(spark):
    day_col = date_add(lit(day(0)), (col("id") % 4).cast("int")).alias("day")
    fact_df = spark.range(20_000).select("id", lit(1).alias("key"), day_col)
    changes_df = spark.createDataFrame(
        [(1, None, 5), (1, day(3), 7)], "key int, since date, v int"
    )
    with session_settings(spark, FIXED_PARTITIONS):
        joined_df = as_of_join(fact_df, changes_df, "key", "day", "since")
        assert_same_rows(joined_df.groupBy("v").count(), [(5, 15_000), (7, 5000)])
        assert largest_task_share(joined_df) < 0.22


def test_dimension_is_broadcast_only_within_size_limit(spark, monkeypatch):
    fact_df = spark.range(10)
    dim_df = spark.range(1000)
    assert SALT not in get_physical_plan(lookup_join(fact_df, dim_df, "id"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert SALT in get_physical_plan(lookup_join(fact_df, dim_df, "id"))
        assert SALT not in get_physical_plan(
            lookup_join(fact_df, dim_df, "id", strategy="broadcast")
        )
    monkeypatch.setattr(joins, "REQUESTED_BROADCAST_BYTES", 100)
    assert SALT in get_physical_plan(
        lookup_join(fact_df, dim_df, "id", strategy="broadcast")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit_bytes", [2**20, 0])
def test_hot_key_broadcast_falls_back_to_salting_above_size_limit(
    spark, no_broadcast, monkeypatch, limit_bytes, how
):
    monkeypatch.setattr(joins, "REQUESTED_BROADCAST_BYTES", limit_bytes)
    keys = [0] * 50 + [None] * 30 + [-1] * 20 + list(range(300))
    fact_df = spark.createDataFrame(list(enumerate(keys)), "n int, key int")
    dim_df = spark.createDataFrame(
        list(enumerate([0, None, *range(250)])), "v int, key int"
    )
    joined_df = lookup_join(fact_df, dim_df, "key", how, JoinStrategy.HOT_BROADCAST)
    assert (f" {SALT}#" in get_physical_plan(joined_df)) == (limit_bytes == 0)
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", how))


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="inner"):
        salted_join(df, df, "id", "full")
    with pytest.raises(TypeError, match="one type"):
        salted_join(df.select(col("id").cast("string")), df, "id")


def test_salted_sales_distributes_duplicates_across_salts(spark, awkward_dir):
    rows = salted_sales(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [row[:2] for row in read_stored_orders(awkward_dir)]
    )
    hot_counts = {
        row.product_id: row.cnt for row in hot_keys(spark, awkward_dir).collect()
    }
    del hot_counts[None]
    assert all(row.is_hot is (row.product_id in hot_counts) for row in rows)
    assert all(0 <= row.salt <= (100 if row.is_hot else 0) for row in rows)
    salt_counts = Counter((row.product_id, row.salt) for row in rows if row.is_hot)
    assert all(
        n <= 1.25 * hot_counts[key] / 101 + 40 for (key, _), n in salt_counts.items()
    )


def test_salts_are_independent_of_file_partitioning(spark, tmp_path):
    data_dir = write_data(tmp_path, [Order()] * 300, n_order_files=5)
    expected = salted_sales(spark, data_dir).collect()
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "0"}):
        assert_same_rows(salted_sales(spark, data_dir).coalesce(1), expected)


@pytest.mark.parametrize("job", [salted_sales, sampled_avg_revenue])
def test_salts_and_samples_are_independent_of_file_path(
    spark, sample_dir, tmp_path, job
):
    (tmp_path / "sales_orders.parquet").mkdir()
    shutil.copy(
        f"{sample_dir}/sales_orders.parquet", tmp_path / "sales_orders.parquet" / "copy"
    )
    shutil.copy(f"{sample_dir}/products.parquet", tmp_path)
    assert_same_rows(job(spark, str(tmp_path)), job(spark, sample_dir))
