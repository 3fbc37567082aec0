"""Test table reads and writes. The malformed values in these tests are synthetic."""

import itertools
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from evenkeel.functions.predicates import build_range_filter
from evenkeel.plans.lineage import materialize
from evenkeel.sources.lines import read_numbered_lines
from evenkeel.sources.schemas import PRODUCT, SALE
from evenkeel.sources.snapshots import SnapshotTable
from evenkeel.sources.tables import read_orders, read_table, write_table
from evenkeel.sources.workspace import shared_folder
from tests.comparison import assert_same_rows
from tests.inspection import get_physical_plan, count_scanned_rows, session_settings


def test_legacy_string_columns_are_cast_to_schema_on_read(spark, tmp_path):
    columns = [name.replace("sale_date", "date") for name in SALE.names]
    rows = [
        ("1", "0", "7", "2020-07-01", "12", " text "),
        ("2", "n/a", None, "soon", "1.5", None),
    ]
    (tmp_path / "sales_parquet").mkdir()
    arrow_table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    pq.write_table(arrow_table, tmp_path / "sales_parquet" / "part-0.parquet")
    orders_df = read_orders(spark, str(tmp_path))
    assert orders_df.schema == SALE
    assert_same_rows(
        orders_df, [(1, 0, 7, date(2020, 7, 1), 12, " text "), (2, *[None] * 5)]
    )


def test_read_table_raises_on_missing_column(spark, awkward_dir):
    with pytest.raises(ValueError, match="no column product_id"):
        read_table(spark, f"{awkward_dir}/sellers.parquet", PRODUCT)


def test_schema_is_refreshed_after_overwrite_with_different_types(spark, tmp_path):
    path = str(tmp_path / "products")
    for row in [("1", "a", "2.5"), (1, "a", 2.5)]:
        spark.createDataFrame([row], PRODUCT.names).write.mode("overwrite").parquet(
            path
        )
        for pattern in (path, f"{path}/*.parquet"):
            assert read_table(spark, pattern, PRODUCT).collect() == [(1, "a", 2.5)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {name: [name * (i % 7) for i in range(500)] for name in ("a.csv", "b.csv")}
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    assert_same_rows(
        lines_df.drop("line_id"),
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ],
    )
    assert lines_df.select("line_id").distinct().count() == 1000


def session_stub(master, checkpoint_dir):
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert shared_folder(session_stub("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    assert Path(shared_folder(session_stub("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_stub("yarn", None))


def test_materialize_writes_to_shared_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(shared_folder(spark) in path for path in files)


class TestSnapshotTable:
    SCHEMA = "key bigint, amount bigint"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return SnapshotTable(
            spark, str(tmp_path), self.SCHEMA, "key", combine=self.add_up
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda *records: spark.createDataFrame(
            list(records), self.SCHEMA
        ).coalesce(1)

    @staticmethod
    def add_up(df):
        totals_df = df.groupBy("key").agg(F.sum("amount").alias("amount"))
        return totals_df.filter("amount <> 0")

    def test_merge_inserts_updates_and_deletes_rows(self, table, rows):
        assert table.is_new() and table.read().isEmpty()
        table.merge(rows((1, 1), (2, 1), (15, 1), (25, 1), (None, 1)))
        before_df = table.read()
        table.merge(rows((1, 5), (25, -1), (None, 1), (30, 1)))
        table.merge(rows())
        table.merge(rows((None, 1)))

        assert_same_rows(table.read(), [(1, 6), (2, 1), (15, 1), (30, 1), (None, 3)])
        assert before_df.count() == 5

    def test_compaction_preserves_rows_and_committed_batch_ids(self, table, rows):
        for batch_id in range(3):
            table.merge(rows((1, 1), (batch_id + 10, 1)), batch_id)
        before_df = table.read()
        assert table.unused_folders() == []
        for _ in range(2):
            table.compact()
        table.merge(rows((1, 1)), batch_id=2)

        assert_same_rows(table.read(), before_df)
        assert "Exchange" not in get_physical_plan(table.read())
        assert len(table.unused_folders()) == 3

    def test_range_filter_skips_files_between_sparse_keys(self, table, rows):
        for key in (1, 500, 900, 1000, None):
            table.append_new(rows((key, 1)))
        for keys, n_rows in [((1, 1000, 1001), 2), ((900, None), 2), ((2,), 0)]:
            result_df = table.read().filter(
                build_range_filter(rows(*((key, 1) for key in keys)), "key")
            )
            assert count_scanned_rows(result_df) == result_df.count() == n_rows

    def test_append_skips_existing_keys(self, table, rows):
        for key in (1, 2, 3):
            table.append_new(rows((key, key), (None, key)))
        table.append_new(rows((1, 9), (4, 4)))
        assert_same_rows(table.read(), [(1, 1), (2, 2), (3, 3), (4, 4), (None, 1)])

    def test_merge_is_idempotent_per_batch_id(self, table, rows):
        for batch_id in (0, 0, 1, 0, 1):
            table.merge(rows((1, 1)), batch_id)
        assert table.read().collect() == [(1, 2)]

    def test_reader_sees_commits_from_another_instance(
        self, spark, tmp_path, table, rows
    ):
        reader = SnapshotTable(spark, str(tmp_path), self.SCHEMA, "key")
        for amount in (1, 2):
            table.replace(rows((1, amount)))
            assert reader.read().collect() == [(1, amount)]

    def test_failed_merge_preserves_previous_snapshot(self, table, rows):
        table.replace(rows((1, 1)))
        with pytest.raises(PySparkException, match="stopped"):
            table.merge(
                rows((1, 1)).withColumn("amount", raise_error("stopped").cast("long")),
                0,
            )
        assert table.read().collect() == [(1, 1)]
        table.merge(rows((1, 1)), 0)
        assert table.read().collect() == [(1, 2)]
