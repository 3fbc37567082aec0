"""Temporal operators for change tables: as-of joins and validity periods.

A change table has at most one row per key and date; a null date means "valid from the start".
A key's history is therefore bounded by the number of days, however many facts reference it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnull,
    lag,
    last,
    lead,
    struct,
    when,
)

from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.joins import union_by_name
from evenkeel.operators.skew import SALT, SaltingPlan

_STATE = "_state"
_EFFECTIVE_STATE = "_in_force"


def as_of_join(
    fact: DataFrame,
    changes: DataFrame,
    key: str,
    fact_date_col: str,
    change_date_col: str,
) -> DataFrame:
    """Left join each fact row to the latest change for its key on or before its date.

    A range join would compare every row of a hot key with every change of that key. Instead,
    facts and changes are unioned and sorted in a single shuffle, and each change is
    forward-filled. Facts for hot keys are salted, with their changes replicated to every salt.
    """
    value_cols = [
        name for name in changes.columns if name not in (key, change_date_col)
    ]
    states = changes.select(
        key,
        col(change_date_col).alias(fact_date_col),
        struct(*value_cols).alias(_STATE),
    )
    salting = SaltingPlan.proportional(fact, key)
    is_fact = isnull(_STATE)
    window = (
        Window.partitionBy(key, SALT)
        .orderBy(asc_nulls_first(fact_date_col), is_fact)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_state = when(
        all_not_null(key, fact_date_col), last(_STATE, ignorenulls=True).over(window)
    )
    return (
        union_by_name(salting.spread(fact), salting.replicate(states))
        .withColumn(_EFFECTIVE_STATE, effective_state)
        .filter(is_fact)
        .select(*fact.columns, f"{_EFFECTIVE_STATE}.*")
    )


def build_validity_periods(
    changes: DataFrame,
    key: str,
    start_col: str,
    value_cols: Sequence[str],
    end_col: str,
) -> DataFrame:
    """Drop changes that leave ``value_cols`` unchanged and add an exclusive ``end_col``."""
    window = Window.partitionBy(key).orderBy(asc_nulls_first(start_col))
    state = struct(*value_cols)
    return (
        changes.withColumn("_is_same", state.eqNullSafe(lag(state).over(window)))
        .filter(~col("_is_same"))
        .select(
            key, start_col, lead(start_col).over(window).alias(end_col), *value_cols
        )
    )
