"""Tests for file compaction of an orders table partitioned by sale date."""

from unittest import mock

import pytest

from evenkeel.loads import compaction
from evenkeel.loads.compaction import compact_sales_files
from evenkeel.sources.schemas import ORDER
from tests.builders import Order, day
from tests.comparison import assert_same_rows
from tests.inspection import data_files

# Row count of each file, by sale_date partition. The target is 10 rows per file.
FILE_SIZES = {day(0): [3, 3, 3, 3], day(1): [20, 1], day(2): [45], None: [1, 1]}
ORDERS = [
    Order(sale_date=key) for key, sizes in FILE_SIZES.items() for _ in range(sum(sizes))
]


@pytest.fixture
def table(spark, tmp_path):
    for batch in range(4):
        sizes = {
            key: sum(sizes[batch : batch + 1]) for key, sizes in FILE_SIZES.items()
        }
        rows = [
            Order(sale_date=key) for key, size in sizes.items() for _ in range(size)
        ]
        writer = spark.createDataFrame(rows, ORDER).coalesce(1).write
        writer.partitionBy("sale_date").parquet(str(tmp_path), mode="append")
    return tmp_path


def read_stored_orders(spark, table_path):
    return spark.read.parquet(str(table_path)).select(*ORDER.names)


def test_rewrites_only_partitions_outside_limits_and_is_idempotent(spark, table):
    files_before = set(data_files(table))
    expected = [
        (day(0), 12, 12, 4, 2, 10, True),
        (day(1), 21, 21, 2, 2, 20, False),
        (day(2), 45, 45, 1, 5, 10, True),
        (None, 2, 2, 2, 1, 2, True),
    ]
    assert_same_rows(compact_sales_files(spark, str(table), 10), expected)
    files_after = data_files(table)
    assert files_before & set(files_after) == set(
        data_files(table / f"sale_date={day(1)}")
    )
    assert len(files_after) == 10
    assert_same_rows(read_stored_orders(spark, table), ORDERS)

    assert compact_sales_files(spark, str(table), 10).filter("rewritten").isEmpty()
    assert data_files(table) == files_after


def test_restores_partially_deleted_partition_after_failure(spark, table):
    def fail_after_partial_delete(*_):
        for path in data_files(table / f"sale_date={day(0)}")[:3]:
            path.unlink()
        raise OSError("stopped by the test")

    with mock.patch.object(
        compaction, "_write_days", fail_after_partial_delete
    ), pytest.raises(OSError):
        compact_sales_files(spark, str(table), 10)
    for _ in range(2):
        report = compact_sales_files(spark, str(table), 10)
        assert sum(row.files_after for row in report.collect()) == 10
        assert_same_rows(read_stored_orders(spark, table), ORDERS)


def test_empty_table_returns_empty_report(spark, tmp_path):
    assert compact_sales_files(spark, str(tmp_path)).isEmpty()
