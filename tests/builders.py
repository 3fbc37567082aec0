"""Builders for small test tables. All names, bills and malformed CSV lines are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.sources import schemas

MONDAY = date(2024, 3, 4)
MAX_LONG = 2**63 - 1
MAX_INT = 2**31 - 1


class Order(NamedTuple):
    """An order row with defaults, so tests set only the relevant fields."""

    order_id: int = 1
    product_id: int | None = 0
    seller_id: int | None = 0
    sale_date: date | None = MONDAY
    num_pieces_sold: int | None = 1
    bill_raw_text: str | None = "bill"
    loaded_at: datetime = datetime(2024, 3, 4, 12)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=offset)


def write_rows(path: Path, schema: StructType, rows: Iterable[Sequence]) -> None:
    """Write rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def append_order_file(data_dir: Path | str, name: str, orders: Iterable[Order]) -> None:
    """Append one Parquet file to the orders table in ``data_dir``."""
    write_rows(
        Path(data_dir, "sales_orders.parquet", f"{name}.parquet"), schemas.ORDER, orders
    )


def read_stored_orders(data_dir: str) -> list[Order]:
    """Read all orders in ``data_dir``."""
    return [
        Order(**row)
        for row in pq.read_table(f"{data_dir}/sales_orders.parquet").to_pylist()
    ]


def copy_data_with_orders(
    data_dir: str, output_dir: Path, orders: Iterable[Order]
) -> str:
    """Create a data directory with ``orders``, symlinking products and sellers in ``data_dir``."""
    append_order_file(output_dir, "all", orders)
    for name in ("products.parquet", "sellers.parquet"):
        (output_dir / name).symlink_to(Path(data_dir, name))
    return str(output_dir)


def write_data(
    data_dir: Path,
    orders: Sequence[Order] = (),
    products: Iterable[tuple] = (),
    sellers: Iterable[tuple] = (),
    updates: Iterable[tuple] = (),
    sales_lines: Sequence[str] = (),
    n_order_files: int = 1,
) -> str:
    """Write a complete data directory. Prices may be numbers or strings."""
    for i in range(n_order_files):
        append_order_file(data_dir, f"part-{i}", orders[i::n_order_files])
    write_rows(
        data_dir / "products.parquet",
        schemas.PRODUCT,
        [(*row[:2], _to_decimal(row[2])) for row in products],
    )
    write_rows(data_dir / "sellers.parquet", schemas.SELLER, sellers)
    write_rows(
        data_dir / "product_updates.parquet",
        schemas.PRODUCT_UPDATE,
        [(*row[:4], _to_decimal(row[4]), row[5]) for row in updates],
    )
    lines = [",".join(schemas.SALE.names), *sales_lines]
    write_rows(
        data_dir / "sales_csv.parquet",
        schemas.CSV_LINE,
        [
            (line_no, "sales_1.csv", line_no, line)
            for line_no, line in enumerate(lines, start=1)
        ],
    )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate edge-case kwargs for ``write_data``. A third of the orders duplicate one row."""
    rng = random.Random(seed)
    product_ids = [*range(130), -5, 2**40, MAX_LONG, -MAX_LONG - 1]
    seller_ids = [*range(0, 1400, 10), -1, 2**35]
    prices = [None, "0", "-3.50", "5", "5", "10", "19.99", "9999999999.99"]
    names = [None, "", ' a, "b" ', "Ångström 🧾"]
    targets = [None, 0, -4, 3, 3, 6, 50]
    days = [
        None,
        *(
            day(offset)
            for offset in (-12, -9, -8, *range(-1, 9), 20, 21, *range(33, 38))
        ),
    ]

    def sample_skewed_id(ids: list[int]) -> int | None:
        return rng.choice([None, 777_777, *ids[:4] * 3, *rng.sample(ids, 10)])

    orders = [
        Order(
            rng.choice([*rng.sample(range(-50, 900), 60), MAX_LONG]),
            sample_skewed_id(product_ids),
            sample_skewed_id(seller_ids),
            rng.choice(days),
            rng.choice([None, 0, -2, *[1, 2, 3] * 8, 40, MAX_INT]),
            _edge_case_bill(rng),
            datetime(2024, 2, 25)
            + timedelta(days=14 * rng.randrange(5), hours=rng.randrange(30)),
        )
        for _ in range(1000)
    ]
    orders += [
        Order(order_id=4, bill_raw_text="A bill that was sent again and again")
    ] * 500
    rng.shuffle(orders)
    updates = [
        (
            update_id,
            sample_skewed_id(product_ids),
            rng.choice(days),
            rng.choice(names),
            rng.choice(prices),
            rng.choice([None, False, False, True]),
        )
        for update_id in range(200)
    ]
    return {
        "orders": orders,
        "products": [
            (key, rng.choice(names), rng.choice(prices)) for key in product_ids[2:]
        ]
        + [(0, "hot", "22"), (1, "warm", "7.25"), (999, "never sold", None)],
        "sellers": [
            (key, rng.choice(names), rng.choice(targets)) for key in seller_ids[2:]
        ]
        + [(0, "hot", 3), (10, "warm", 6)],
        "updates": updates + updates[:20],
        "sales_lines": [_edge_case_line(rng) for _ in range(600)],
    }


def _to_decimal(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def _edge_case_bill(rng: random.Random) -> str | None:
    edge_cases = [
        None,
        "",
        " ",
        "\t",
        "N/A",
        "n/a",
        "é",
        "e\u0301",
        "АΑÀa",
        "A" * 300,
        "🧾" * 16,
    ]
    edge_cases += [
        'say "hi", \\ \\"',
        "two\nlines\r\nor\rthree",
        " padded ",
        '"',
        '""',
        "#",
        "\\",
    ]
    if rng.random() < 0.3:
        return rng.choice(edge_cases)
    return f"An ordinary bill, number {rng.randrange(900)}"


def _edge_case_line(rng: random.Random) -> str:
    numbers = [
        "",
        " ",
        '""',
        " 7 ",
        "+4",
        "-0",
        "007",
        "3.5",
        "1e3",
        "12x",
        '"1,5"',
        "１２",
        "\t7",
    ]
    numbers += [
        "7\u2028",
        str(MAX_INT + 1),
        str(MAX_LONG),
        str(MAX_LONG + 1),
        *["12", '"3"'] * 25,
    ]
    dates = [
        "",
        "2024-02-30",
        "2024-3-5",
        "0000-01-01",
        "2024-03-05T00",
        " 2024-02-29 ",
    ]
    bills = [
        "",
        " x ",
        '"a, ""b"""',
        "back\\",
        '"back\\"',
        "Ünï",
        "# no remark",
        "NULL",
    ]
    order_id, product_id, seller_id, quantity = rng.choices(numbers, k=4)
    sale_date = rng.choice([*dates, *["2024-03-05"] * 12])
    line = ",".join(
        [order_id, product_id, seller_id, sale_date, quantity, rng.choice(bills)]
    )
    malformed = [
        "",
        "   ",
        "# paused",
        "1,2,3",
        line + ",",
        ",,,,,",
        ",".join(schemas.SALE.names),
    ]
    return rng.choice(malformed) if rng.random() < 0.15 else line
