"""Strict parsing of strings to typed values. Malformed input becomes null and never fails a job.

Spark's built-in casts are too lenient for validation: they accept ``2024-3-5`` as a date and
``1e3`` or ``NaN`` as a number. A value is therefore cast only if it matches the expected format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, trim, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

# Accepted formats, matched after trimming. Year 0 is not a valid calendar year.
_TYPE_PATTERNS = {
    IntegralType: r"\A[+-]?[0-9]+\z",
    FractionalType: r"\A[+-]?[0-9]+(\.[0-9]+)?\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    value = trim(text)
    for base_type, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, base_type):
            return when(value.rlike(pattern), value.try_cast(data_type))
    return value.try_cast(data_type)


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator so predicate pushdown does not duplicate it in filters."""
    return explode(array(expr))
