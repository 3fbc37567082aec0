"""Test that streaming jobs match batch results across micro-batches, restarts and replays."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from evenkeel.definitions import read_sql_definition
from evenkeel.sources.streams import order_stream
from evenkeel.sources.tables import read_sellers
from evenkeel.sources.workspace import shared_folder
from evenkeel.streaming.daily import (
    stream_daily_distinct_products,
    stream_daily_revenue,
)
from evenkeel.streaming.dedup import stream_order_dedup
from evenkeel.streaming.duplicates import DuplicateBills, stream_duplicate_bills
from evenkeel.streaming.hot_windows import HotProducts, stream_hot_keys
from evenkeel.streaming.ingest import stream_sales_csv_ingest
from evenkeel.streaming.sellers import (
    TargetAlerts,
    stream_seller_standings,
    stream_seller_target_alerts,
)
from tests.builders import MONDAY, Order, append_order_file, write_data
from tests.comparison import assert_matches_sql, assert_same_rows, query
from tests.inspection import data_files, failing_commit

FINAL_RESULTS = {
    stream_order_dedup: ("streaming", "stream_order_dedup"),
    stream_daily_revenue: ("streaming", "stream_daily_revenue"),
    stream_hot_keys: ("streaming", "stream_hot_keys"),
    stream_daily_distinct_products: ("reports", "daily_distinct_products"),
    stream_duplicate_bills: ("reports", "duplicate_bills"),
    stream_seller_standings: ("reports", "seller_standings"),
}


def uncommit_batch(job_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a crash between write and commit."""
    for commit_file in (job_dir / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize("after_publishing", [False, True])
@pytest.mark.parametrize(
    "job", [stream_daily_distinct_products, stream_order_dedup, stream_hot_keys]
)
def test_restart_recovers_from_commit_failure(
    spark, awkward_dir, tmp_path, job, after_publishing
):
    with failing_commit(1, after_publishing), pytest.raises(StreamingQueryException):
        job(spark, awkward_dir, str(tmp_path))
    recovered_df = job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        recovered_df, read_sql_definition(*FINAL_RESULTS[job]), awkward_dir
    )


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "sales.csv"
    landing_dir.mkdir()
    # Synthetic CSV export with one duplicate row and two malformed rows.
    csv_text = (
        'header\n1,2,3,soon,,"a, ""b"""\n1,2\n1,2,3,4,5,6,7\n\n1,2,3,soon,,"a, ""b"""\n'
    )
    expected_row = ("1", "2", "3", "soon", None, 'a, "b"')
    for n_files, file_name in enumerate(["b.csv", "a.csv"], start=1):
        (landing_dir / file_name).write_text(csv_text)
        for _ in range(2):
            ingested_df = stream_sales_csv_ingest(
                spark, str(tmp_path), str(tmp_path / "job")
            )
            assert_same_rows(ingested_df, [expected_row] * 2 * n_files)


def test_files_are_processed_regardless_of_modification_time(spark, tmp_path):
    data_dir = str(tmp_path)
    job_dir = str(tmp_path / "job")
    append_order_file(data_dir, "fresh", [Order(1)])
    stream_order_dedup(spark, data_dir, job_dir)
    append_order_file(data_dir, "from-the-archive", [Order(2)])
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(
        tmp_path / "sales_orders.parquet" / "from-the-archive.parquet",
        (old_mtime, old_mtime),
    )
    assert stream_order_dedup(spark, data_dir, job_dir).count() == 2


def test_batches_can_be_compacted_and_leave_no_intermediate_tables(
    spark, awkward_dir, tmp_path
):
    files_before = data_files(shared_folder(spark))
    job = HotProducts(spark, str(tmp_path))
    result_df = job.catch_up(order_stream(spark, awkward_dir, batch_bytes=1))
    job.compact()
    assert_same_rows(job.result(), result_df)
    assert len(job.result().inputFiles()) < len(result_df.inputFiles())
    assert data_files(shared_folder(spark)) == files_before


def test_alert_is_emitted_once_in_batch_that_reaches_target(spark, tmp_path):
    data_dir = write_data(
        tmp_path / "data", [Order(num_pieces_sold=6)], sellers=[(0, "a", 10)]
    )
    job = TargetAlerts(spark, str(tmp_path / "job"), read_sellers(spark, data_dir))
    assert job.catch_up(order_stream(spark, data_dir)).isEmpty()

    append_order_file(
        data_dir, "reaches", [Order(num_pieces_sold=5), Order(num_pieces_sold=-9)]
    )
    with failing_commit(1, after_publishing=True), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up(order_stream(spark, data_dir))
    append_order_file(data_dir, "exceeds", [Order(num_pieces_sold=50)])
    assert job.catch_up(order_stream(spark, data_dir)).collect() == [
        (0, MONDAY, 10, 11)
    ]
    assert (job.alerts_after(0).count(), job.alerts_after(1).count()) == (1, 0)


def test_alerts_match_seller_days_that_reach_target(spark, awkward_dir, tmp_path):
    expected = query(
        awkward_dir,
        """
        SELECT seller_id, sale_date, daily_target, sum(num_pieces_sold) AS pieces
        FROM sales_orders JOIN sellers USING (seller_id)
        WHERE sale_date IS NOT NULL AND num_pieces_sold > 0 AND daily_target > 0
        GROUP BY ALL HAVING pieces >= daily_target
        """,
    )
    assert_same_rows(stream_seller_target_alerts(spark, awkward_dir), expected)

    job = TargetAlerts(spark, str(tmp_path), read_sellers(spark, awkward_dir))
    alerts = job.catch_up(order_stream(spark, awkward_dir, batch_bytes=1)).collect()
    final_totals = {row[:3]: row[3] for row in expected}
    assert_same_rows([row[:3] for row in alerts], final_totals)
    assert all(
        row.daily_target <= row.pieces_at_alert <= final_totals[row[:3]]
        for row in alerts
    )
    assert any(row.pieces_at_alert < final_totals[row[:3]] for row in alerts)


def test_product_can_lose_and_regain_hot_key_status(spark, tmp_path):
    def ingest_and_get_hot_keys(file_name, product_ids):
        append_order_file(
            tmp_path, file_name, [Order(product_id=key) for key in product_ids]
        )
        rows = stream_hot_keys(spark, str(tmp_path), str(tmp_path / "job")).collect()
        return [row[1:] for row in rows if row.window_start == datetime(2024, 3, 4, 12)]

    assert ingest_and_get_hot_keys("burst", [1, 1, 1, 2, 2]) == [(1, 3, 5)]
    assert ingest_and_get_hot_keys("flood", [1, *list(range(10, 70)) * 5]) == []
    assert ingest_and_get_hot_keys("revival", [1, 1, 1]) == [(1, 7, 309)]


def test_late_batch_updates_all_overlapping_windows(spark, tmp_path):
    def ingest_and_verify(file_name, hour_offsets, product_ids):
        start = datetime(1969, 12, 31)
        timestamps = [start + timedelta(hours=offset) for offset in hour_offsets]
        orders = [
            Order(product_id=key, loaded_at=ts)
            for ts in timestamps
            for key in product_ids
        ]
        append_order_file(tmp_path, file_name, orders)
        result_df = stream_hot_keys(spark, str(tmp_path), str(tmp_path / "job"))
        assert_matches_sql(
            result_df,
            read_sql_definition("streaming", "stream_hot_keys"),
            str(tmp_path),
        )

    ingest_and_verify("steady", range(0, 72, 6), range(50))
    ingest_and_verify("late", [23.9], [7, 7, 99, 99, 99, 99, 99])


def test_running_query_processes_new_files_and_preserves_session_config(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    append_order_file(tmp_path, "first", [Order(2)])
    job = DuplicateBills(spark, str(tmp_path / "job"), str(tmp_path))
    streaming_query = job.start(
        order_stream(spark, str(tmp_path)), interval="100 milliseconds"
    )
    try:
        streaming_query.processAllAvailable()
        append_order_file(tmp_path, "_second", [Order(3), Order(4)])
        table_dir = tmp_path / "sales_orders.parquet"
        (table_dir / "_second.parquet").rename(table_dir / "second.parquet")
        streaming_query.processAllAvailable()
        metrics = streaming_query.recentProgress[0].stateOperators[0].customMetrics
    finally:
        streaming_query.stop()
    assert job.result().collect() == [("bill", 2)]
    assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.getAll == original_conf
