"""Schemas and paths for the tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(12, 2)

# Optional column that distinguishes exact duplicate rows. See ``tables.read_table``.
ROW_TAG = "_row_tag"


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return _schema(**dict.fromkeys(schema.names, StringType()))


SALE = _schema(
    order_id=LongType(),
    product_id=LongType(),
    seller_id=LongType(),
    sale_date=DateType(),
    num_pieces_sold=IntegerType(),
    bill_raw_text=StringType(),
)
ORDER = StructType([*SALE.fields, StructField("loaded_at", TimestampNTZType())])
PRODUCT = _schema(product_id=LongType(), product_name=StringType(), price=PRICE)
SELLER = _schema(
    seller_id=LongType(), seller_name=StringType(), daily_target=LongType()
)
PRODUCT_UPDATE = _schema(
    update_id=LongType(),
    product_id=LongType(),
    valid_from=DateType(),
    product_name=StringType(),
    price=PRICE,
    is_removed=BooleanType(),
)
CSV_LINE = _schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)


@dataclass(frozen=True)
class Export:
    """One of the three CSV exports and its target Parquet table of string columns."""

    name: str
    schema: StructType
    cluster_by: str | None = None

    def csv_path(self, export_dir: str) -> str:
        """Return the path to the CSV file or directory of CSV files."""
        return f"{export_dir}/{self.name}.csv"

    def lines_path(self, data_dir: str) -> str:
        """Return the path to the Parquet table storing the raw export as one row per line."""
        return f"{data_dir}/{self.name}_csv.parquet"

    def table_path(self, data_dir: str) -> str:
        """Return the path to the target Parquet directory."""
        return f"{data_dir}/{self.name}_parquet"


SALES_EXPORT = Export("sales", SALE, cluster_by="product_id")
PRODUCTS_EXPORT = Export("products", PRODUCT)
SELLERS_EXPORT = Export("sellers", SELLER)
