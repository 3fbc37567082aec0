"""Tests for the on-disk output of load jobs. The malformed CSV lines are synthetic."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from evenkeel.definitions import read_sql_definition
from evenkeel.loads.bucketing import BucketedTablePair, bucketed_product_join
from evenkeel.loads.daily_summary import DailySummary, daily_summary_refresh
from evenkeel.loads.export import export_sales_csv
from evenkeel.loads.ingest import (
    ingest_products_csv,
    ingest_sales_csv,
    sales_report_from_csv,
)
from evenkeel.loads.publishing import publish_sales_reports
from evenkeel.loads.relayout import balanced_sales_write, clustered_sales_write
from evenkeel.loads.upserts import Catalog, LatestOrders, order_upsert, product_upsert
from evenkeel.loads.validation import sales_csv_quarantine
from evenkeel.reports.revenue import avg_order_revenue
from evenkeel.sources.layout import Layout, write_balanced
from evenkeel.sources.schemas import ORDER, PRODUCT, PRODUCT_UPDATE, SALE
from tests.builders import Order, day, read_stored_orders, write_data
from tests.comparison import assert_matches_sql, assert_same_rows, query
from tests.event_log import recorded_tasks
from tests.inspection import (
    data_files,
    failing_commit,
    get_physical_plan,
    session_settings,
)


def products_by_file(directory):
    return [
        pq.read_table(path)["product_id"].to_pylist() for path in data_files(directory)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingest_drops_only_lines_with_wrong_field_count(spark, tmp_path, line_end):
    header = "product_id,product_name,price"
    valid_rows_by_line = {
        "1,a,10": ("1", "a", "10"),
        '2,"x, ""y""", oops ': ("2", 'x, "y"', " oops "),
        '3,"",': ("3", None, None),
        '#4,"back\\",\\N': ("#4", "back\\", "\\N"),
        ",,": (None, None, None),
        header: ("product_id", "product_name", "price"),
    }
    malformed_lines = [
        "5,b",
        "6,c,30,extra",
        "7,d,40,",
        "",
        "  ",
        "# paused",
        "," * 30_000,
    ]
    text = line_end.join(
        [header, *malformed_lines, *valid_rows_by_line, *valid_rows_by_line]
    )
    (tmp_path / "products.csv").write_bytes(text.encode())
    for _ in range(2):
        stored = ingest_products_csv(spark, str(tmp_path), str(tmp_path / "data"))
        assert_same_rows(stored, [*valid_rows_by_line.values()] * 2)
        assert stored.count() == 2 * len(valid_rows_by_line)


def test_explicit_line_separator_preserves_carriage_returns_in_fields(spark, tmp_path):
    (tmp_path / "products.csv").write_bytes(b'header\n1,"a\rb",5\n2,c\rd,6\n')
    stored = ingest_products_csv(spark, str(tmp_path), line_end="\n")
    assert_same_rows(stored, [("1", "a\rb", "5"), ("2", "c\rd", "6")])


def test_ingested_sales_keep_each_product_in_one_file(spark, tmp_path):
    (tmp_path / "sales.csv").mkdir()
    for name in "abc":
        lines = [f"{n},{n % 30 or ''},1,2024-03-04,1,x" for n in range(200)]
        (tmp_path / "sales.csv" / f"{name}.csv").write_text(
            "\n".join(["header", *lines])
        )
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "5"}):
        assert ingest_sales_csv(spark, str(tmp_path), str(tmp_path)).count() == 600
    files = products_by_file(tmp_path / "sales_parquet")
    assert sum(len(set(products)) for products in files) == 30


def test_balanced_ingest_splits_hot_key_across_files(spark, tmp_path):
    lines = [f"{n},{0 if n % 10 else n},1,2024-03-04,1,x" for n in range(4000)]
    (tmp_path / "sales.csv").write_text("\n".join(["header", "too,short", *lines]))
    assert (
        ingest_sales_csv(spark, str(tmp_path), str(tmp_path), Layout.BALANCED).count()
        == 4000
    )
    files = products_by_file(tmp_path / "sales_parquet")
    assert len(files) == spark.sparkContext.defaultParallelism
    assert max(map(len, files)) <= 1.5 * 4000 / len(files)


@pytest.mark.parametrize(
    ("product", "n_hot", "n_tasks"),
    [
        ("IF(id % 10 = 0, id DIV 500, -1)", 3600, 1),
        ("IF(id % 10 = 0, id DIV 500, NULL)", 3600, 41),
        ("IF(id < 2400, -1, NULLIF(id DIV 50, 60))", 2400, 7),
        ("-1", 4000, 3),
    ],
)
def test_balanced_write_does_not_shuffle_majority_key(
    spark, tmp_path, product, n_hot, n_tasks
):
    df = spark.range(4000, numPartitions=n_tasks).selectExpr(
        "id", f"{product} AS product_id"
    )
    df.limit(5).write.parquet(str(tmp_path), "overwrite")
    with recorded_tasks(spark) as tasks:
        stored = write_balanced(df, str(tmp_path), "product_id", 40)
    assert (
        sum(task.rows_written for task in tasks if not task.shuffle_rows_read) == n_hot
    )
    assert_same_rows(stored, df)
    files = products_by_file(tmp_path)
    assert (
        len(files) <= 40
        and 0 < min(map(len, files)) <= max(map(len, files)) <= 1.5 * 4000 / 40
    )
    _, *rare_keys = Counter(
        key for products in files for key in set(products)
    ).most_common()
    assert all(n_files <= 2 for _, n_files in rare_keys)
    assert (tmp_path / "_SUCCESS").exists()


def test_csv_validation_reports_line_numbers(spark, tmp_path):
    lines = ["header", "1,2,3,2024-03-04,5,fine", "", "2,2,3,2024-02-30,5,no such day"]
    (tmp_path / "sales.csv").write_text("\n".join(lines))
    rejected = sales_csv_quarantine(spark, str(tmp_path)).select(
        "file_name", "line_no", "reason"
    )
    assert_same_rows(
        rejected, [("sales.csv", 3, "blank"), ("sales.csv", 4, "sale_date")]
    )


def test_bucketed_tables_are_balanced_and_join_without_shuffle(
    spark, awkward_dir, tmp_path, no_broadcast
):
    for _ in range(2):
        bucketed_product_join(spark, awkward_dir, str(tmp_path), "shop")
    joined = BucketedTablePair(spark, "shop", "product_id").join(keep_unmatched=True)
    assert_same_rows(joined.select(*ORDER.names), read_stored_orders(awkward_dir))
    assert "Exchange" not in get_physical_plan(joined)
    row_counts = [
        len(products) for products in products_by_file(tmp_path / "shop_fact")
    ]
    assert joined.count() == sum(row_counts) == len(read_stored_orders(awkward_dir))
    assert max(row_counts) <= 2 * sum(row_counts) / len(row_counts)


def test_bucketing_does_not_overwrite_unrelated_table_with_same_name(spark, empty_dir):
    spark.range(3).write.saveAsTable("taken_fact")
    with pytest.raises(FileExistsError, match="not earlier output"):
        bucketed_product_join(spark, empty_dir, name="taken")
    assert spark.table("taken_fact").count() == 3


def test_csv_report_and_downstream_jobs_read_ingested_tables(spark, tmp_path):
    lines_by_table = {
        "sales": [
            "1,7,1,,2,",
            "2,7,2,, 4 ,",
            "3,07,1,,6,",
            "4,8,1,,x,",
            "5,,1,,,",
            "broken",
        ],
        "products": ["7,a,10", "7,a,20.5", "8,b,1", "9,c,free"],
        "sellers": ["1,a,8", "2,b,0"],
    }
    for name, lines in lines_by_table.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["header", *lines]))
    data_dir = str(tmp_path / "data")
    for _ in range(2):
        report = sales_report_from_csv(spark, str(tmp_path), data_dir)
        assert_same_rows(report, [(5, 4, 2, 3, 6 * 30.5 / 4, 0.5)])
    assert_same_rows(avg_order_revenue(spark, data_dir), [(12 * 30.5 / 6,)])


def test_each_data_line_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    for _ in range(2):
        rejected = sales_csv_quarantine(spark, awkward_dir, str(tmp_path))
    accepted = spark.read.parquet(str(tmp_path / "accepted"))
    assert accepted.drop("line_id").schema == SALE
    assert accepted.filter("order_id IS NULL").isEmpty()
    assert_same_rows(
        accepted.select("line_id").union(rejected.select("line_id")),
        query(awkward_dir, "SELECT line_id FROM sales_csv WHERE line_no > 1"),
    )
    assert rejected.select("reason").distinct().count() == 7


def test_export_overwrites_output_and_writes_header_in_every_file(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        exported = export_sales_csv(spark, awkward_dir, str(tmp_path / "out"))
    assert exported.count() == len(read_stored_orders(awkward_dir))
    headers = {
        path.read_text().partition("\n")[0] for path in data_files(tmp_path, "csv")
    }
    assert headers == {",".join(SALE.names)}


@pytest.mark.parametrize("job", [clustered_sales_write, balanced_sales_write])
def test_layout_rewrite_preserves_all_rows_and_columns(
    spark, awkward_dir, tmp_path, job
):
    for _ in range(2):
        job(spark, awkward_dir, str(tmp_path / "out"), 5)
    assert len(data_files(tmp_path)) == 5
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), read_stored_orders(awkward_dir)
    )


@pytest.mark.parametrize(
    ("max_files", "alone"), [(200, [7, None]), (4, [7, None]), (2, [7])]
)
def test_clustered_write_gives_hot_keys_dedicated_files(
    spark, tmp_path, max_files, alone
):
    products = [7] * 1200 + [None] * 1000 + [*range(100, 400)] * 2
    orders = [Order(order_id, product) for order_id, product in enumerate(products)]
    data_dir = write_data(tmp_path / "in", orders, n_order_files=3)
    report = clustered_sales_write(spark, data_dir, str(tmp_path / "out"), max_files)
    assert_same_rows(report, [(key, n, n, 1) for key, n in Counter(products).items()])
    files = [set(keys) for keys in products_by_file(tmp_path / "out")]
    assert len(files) <= max_files
    assert all({key} in files for key in alone)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_balanced_write_limits_file_skew_and_colocates_rare_keys(
    spark, request, tmp_path, tables
):
    report = balanced_sales_write(
        spark, request.getfixturevalue(tables), str(tmp_path / "out")
    )
    files = products_by_file(tmp_path)
    n_rows = Counter(product for products in files for product in products)
    file_sizes = defaultdict(list)
    for products in files:
        for product in set(products):
            file_sizes[product].append(len(products))

    assert len(files) <= 200
    assert all(len(products) <= 1.5 * n_rows.total() / 200 + 5 for products in files)
    assert all(
        len(file_sizes[key]) <= 2
        for key, n in n_rows.items()
        if n <= n_rows.total() / 400
    )
    assert_same_rows(
        report,
        [
            (key, n_rows[key], len(sizes), max(sizes))
            for key, sizes in file_sizes.items()
        ],
    )


def test_order_upsert_is_independent_of_batching_and_arrival_order(
    spark, awkward_dir, tmp_path
):
    orders = read_stored_orders(awkward_dir)
    random.Random(4).shuffle(orders)
    table = LatestOrders(spark, str(tmp_path))
    for batch in (orders[900:], orders[:300], [], orders[300:900], orders[:300]):
        table.merge(spark.createDataFrame(batch, ORDER))
    assert_matches_sql(
        table.read(), read_sql_definition("loads", "order_upsert"), awkward_dir
    )


@pytest.mark.parametrize(
    ("job", "table"), [(order_upsert, LatestOrders), (product_upsert, Catalog)]
)
def test_failed_upsert_leaves_table_readable_and_resumes(
    spark, awkward_dir, tmp_path, job, table
):
    with failing_commit(number=2), pytest.raises(OSError, match="stopped"):
        job(spark, awkward_dir, str(tmp_path))
    keys = [row[0] for row in table(spark, str(tmp_path)).read().collect()]
    assert 0 < len(keys) == len(set(keys))
    result = job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result, read_sql_definition("loads", job.__name__), awkward_dir)


def test_backdated_update_does_not_restore_deleted_product(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    catalog.initialize(spark.createDataFrame([(1, "first", None)], PRODUCT))

    def merge_and_collect(*update):
        catalog.merge(spark.createDataFrame([update], PRODUCT_UPDATE))
        return catalog.read().collect()

    assert merge_and_collect(1, 1, day(5), None, None, True) == []
    assert merge_and_collect(2, 1, day(4), "backdated", None, False) == []
    assert merge_and_collect(3, 1, day(6), "relisted", None, None) == [
        (1, "relisted", None, 3)
    ]


def test_summary_load_overwrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    summary = DailySummary(spark, str(tmp_path))
    first_batch = [
        Order(sale_date=day(0)),
        Order(sale_date=day(-3)),
        Order(sale_date=None),
    ]
    summary.apply(spark.createDataFrame(first_batch, ORDER), "first")
    unaffected_files = data_files(tmp_path / "summary" / f"sale_date={day(0)}")
    late_batch = [
        *first_batch[1:],
        Order(product_id=5, sale_date=day(-3), num_pieces_sold=None),
    ]
    for _ in range(2):
        summary.apply(spark.createDataFrame(late_batch, ORDER), "2024/03/04 late")

    assert_same_rows(
        summary.read(),
        [(day(0), 0, 1, 1, 1, 0), (day(-3), 0, 3, 2, 2, 3), (None, 0, 2, 2, 1, 0)],
    )
    assert unaffected_files and all(path.exists() for path in unaffected_files)


def test_summary_rejects_batches_that_overlap_applied_batches(
    spark, awkward_dir, tmp_path
):
    def refresh(*offsets):
        return daily_summary_refresh(
            spark, awkward_dir, str(tmp_path), list(map(day, offsets))
        )

    refresh(10)
    for offsets in [(), (9,), (10, 30)]:
        with pytest.raises(ValueError, match="differently"):
            refresh(*offsets)
    sql = read_sql_definition("loads", "daily_summary_refresh")
    assert_matches_sql(refresh(10, 400), sql, awkward_dir)
