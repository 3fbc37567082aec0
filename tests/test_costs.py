"""Test job read, shuffle and write volumes using task metrics. All bills are synthetic."""

import random
import statistics

import pytest
from pyspark.sql.functions import col

from evenkeel.functions.bits import word_index
from evenkeel.loads.upserts import LatestOrders
from evenkeel.operators.overlap import index_owners, set_overlaps
from evenkeel.operators.skew import salted_join
from evenkeel.reports.bills import duplicate_bills, reused_bill_texts
from evenkeel.sources.schemas import ORDER
from evenkeel.sources.tables import read_orders
from evenkeel.streaming.duplicates import stream_duplicate_bills
from tests.builders import Order, write_data
from tests.comparison import assert_same_rows
from tests.event_log import recorded_tasks
from tests.inspection import data_files, session_settings


def without_partition_coalescing(spark, n_partitions):
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)


def test_hot_key_detection_has_no_task_skew_with_many_partitions(spark, no_broadcast):
    fact = spark.range(80_000, numPartitions=4).select(
        (col("id") % 79_000).alias("key")
    )
    dimension = spark.range(0, 80_000, 2, numPartitions=4).toDF("key")
    with without_partition_coalescing(spark, 400), recorded_tasks(spark) as tasks:
        rows = salted_join(fact, dimension, "key").collect()
    rows_per_task = [task.shuffle_rows_read for task in tasks if task.shuffle_rows_read]
    assert max(rows_per_task) < 3 * statistics.mean(rows_per_task)
    assert_same_rows(rows, fact.join(dimension, "key"))


def test_owner_bitset_stays_dense_with_many_partitions(spark):
    members = spark.range(130).select((col("id") * 999).alias("owner"), col("id") % 60)
    members = members.toDF("owner", "item")
    expected = set_overlaps(members, "owner", "item").collect()
    with without_partition_coalescing(spark, 200):
        word_indices = index_owners(members, "owner").select(word_index(col("number")))
        assert set(word_indices.collect()) == {(0,), (1,), (2,)}
        assert_same_rows(set_overlaps(members, "owner", "item"), expected)


@pytest.mark.parametrize(
    "job", [duplicate_bills, reused_bill_texts, stream_duplicate_bills]
)
def test_only_duplicate_bills_are_shuffled(spark, tmp_path, no_broadcast, job):
    bills = [random.Random(seed).randbytes(2500).hex() for seed in range(2000)]
    orders = [
        Order(2 * i, bill_raw_text=bill) for i, bill in enumerate(bills + bills[:10])
    ]
    data_dir = write_data(tmp_path, orders, n_order_files=3)
    with recorded_tasks(spark) as tasks:
        duplicates = [row[0] for row in job(spark, data_dir).collect()]
    assert sorted(duplicates) == sorted(bills[:10])
    assert sum(task.shuffle_bytes_written for task in tasks) < 0.05 * sum(
        map(len, bills)
    )


def test_merge_io_is_proportional_to_batch_size(spark, sample_dir, tmp_path):
    table = LatestOrders(spark, str(tmp_path))
    with without_partition_coalescing(spark, 16):
        table.merge(read_orders(spark, sample_dir))
    files_before = data_files(tmp_path)
    n_orders = table.read().count()
    table.merge(spark.createDataFrame([], ORDER))
    assert len(files_before) == 16 and data_files(tmp_path) == files_before

    sampled_rows = random.Random(1).sample(table.read().collect(), 50)
    updates = [Order(*row)._replace(num_pieces_sold=10**6) for row in sampled_rows]
    with recorded_tasks(spark) as tasks:
        table.merge(spark.createDataFrame(updates, ORDER))
    assert sum(task.rows_written for task in tasks) == 50
    assert sum(task.rows_read for task in tasks) == 0
    assert table.read().count() == n_orders
    assert_same_rows(table.read().filter(col("num_pieces_sold") == 10**6), updates)
