"""Shared measures that must be computed consistently across jobs."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, rint, trunc, try_divide
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(38, 2)


def revenue(quantity_col: str = "num_pieces_sold") -> Column:
    """Return ``price`` times quantity as an exact decimal, or null if either is null."""
    return (col("price") * col(quantity_col)).cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for a zero denominator regardless of ANSI mode.

    Means are computed as an exact sum divided by a count, so that they do not depend on
    summation order.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_or_zero(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def stable_sum(values: Column) -> Column:
    """Sum small doubles in fixed point (six decimals), so the result is independent of row order.

    Use this for ranking scores, where floating-point error would break ties nondeterministically.
    """
    return F.sum(rint(values * 1e6).cast("long")) / 1e6


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def load_delay_days() -> Column:
    """Return calendar days from sale date to load date; negative for future-dated orders."""
    return datediff(col("loaded_at").cast("date"), "sale_date")


def days_before(as_of_date: date) -> Column:
    """Return days from the sale date to ``as_of_date``; 1 for a sale on the previous day."""
    return datediff(lit(as_of_date), "sale_date")


def decay_weight(age_days: Column, half_life_days: float) -> Column:
    """Return an exponential decay weight that halves every ``half_life_days``."""
    return F.pow(lit(0.5), age_days / half_life_days)
