"""Filter predicates."""

import functools
import operator
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit, log2, trim, unix_date
from pyspark.sql.types import DateType


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this pushes down to the scan."""
    return functools.reduce(operator.and_, (col(name).isNotNull() for name in columns))


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def null_safe_isin(column: str, values: Collection) -> Column:
    """Return whether ``column`` is in a small collection of values, which may include null."""
    in_values = col(column).isin([value for value in values if value is not None])
    return in_values | isnull(column) if None in values else in_values


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a range predicate covering all values of a numeric or date ``column`` in ``df``.

    It may match other values too, but uses several narrow ranges so one old outlier does not force
    a wide scan. Bounds are collected eagerly because Parquet data skipping requires literals.
    """
    is_date = isinstance(df.schema[column].dataType, DateType)
    numeric_value = (unix_date(column) if is_date else col(column)).cast("double")
    # Ranges are narrower near the maximum, where a load's keys are most concentrated.
    distance = lit(df.agg(F.max(numeric_value)).first()[0]) - numeric_value
    ranges = (
        df.groupBy(floor(log2(distance + 1)))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    conditions = (
        isnull(column) if low is None else col(column).between(low, high)
        for _, low, high in ranges
    )
    return functools.reduce(operator.or_, conditions, lit(False))
