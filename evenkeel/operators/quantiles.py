"""Percentiles computed from histograms and sketches to avoid sorting raw rows.

Uses the nearest-rank method, without interpolation: percentile p of n values is the value at
rank ceil(p * n / 100).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    explode,
    lit,
    percentile_approx,
    struct,
    when,
)

from evenkeel.operators.joins import lookup_join
from evenkeel.operators.running import with_running_total
from evenkeel.operators.skew import Keys, key_list
from evenkeel.plans.lineage import materialize

# Number of significant decimal digits that a double is guaranteed to preserve.
_DOUBLE_DIGITS = 15


def exact_percentiles(
    histogram: DataFrame, value_col: str, count_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per ``percentile`` with its exact value, from a histogram of any size."""
    if not all(0 < percent <= 100 for percent in percentiles):
        raise ValueError("percentiles must lie above 0 and at most at 100")
    cumulative = with_running_total(histogram, [value_col], col(count_col))
    target = col("percentile") * col("grand_total")
    upper_bound = col("running_total") * 100
    return (
        cumulative.withColumn("percentile", explode(lit(list(percentiles))))
        .filter((upper_bound - col(count_col) * 100 < target) & (target <= upper_bound))
        .select("percentile", value_col)
    )


def with_cumulative_counts(
    histogram: DataFrame, group_by: Keys, value_col: str, count_col: str
) -> DataFrame:
    """Add each group's ``running_total`` (by ascending value) and ``grand_total`` of the counts.

    All distinct values of a group are processed in one task, so this suits low-cardinality
    values such as counts and quantities.
    """
    window = Window.partitionBy(*key_list(group_by))
    return histogram.withColumns(
        {
            "running_total": F.sum(count_col).over(window.orderBy(value_col)),
            "grand_total": F.sum(count_col).over(window),
        }
    )


def percentile_of(value_col: str, percent: int) -> Column:
    """Return an aggregate for a group's percentile over ``with_cumulative_counts`` output."""
    meets_threshold = col("running_total") * 100 >= col("grand_total") * percent
    return F.min(when(meets_threshold, col(value_col)))


def sketched_percentiles(
    df: DataFrame,
    group_by: Keys,
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int,
) -> DataFrame:
    """Compute approximate percentiles of a decimal column for each group.

    The result has ``n_values`` and one column per percentile, such as ``p50``. Each estimate is
    one of the group's n values, with a rank error of at most n / ``accuracy``.
    """
    keys = key_list(group_by)
    output_cols = [f"p{percent}" for percent in percentiles]
    sketch = percentile_approx(
        value_col, [percent / 100 for percent in percentiles], accuracy
    )
    estimates = materialize(
        df.groupBy(*keys).agg(
            count(value_col).alias("n_values"),
            *(sketch[i].alias(name) for i, name in enumerate(output_cols)),
        )
    )
    precision_limit = 10 ** (_DOUBLE_DIGITS - df.schema[value_col].dataType.scale)
    if estimates.filter(
        exists(array(*output_cols), lambda p: F.abs(p) >= precision_limit)
    ).isEmpty():
        return estimates

    # The sketch stores doubles, so look up the original decimals where precision was lost.
    def recover_exact_value(name: str) -> Column:
        matches_estimate = col(value_col).cast("double") == col(name).cast("double")
        return F.min(when(matches_estimate, col(value_col))).alias(name)

    null_safe_key = {"_group": struct(*keys)}
    estimates = estimates.withColumns(null_safe_key).drop(*keys)
    joined = lookup_join(df.withColumns(null_safe_key), estimates, "_group")
    return joined.groupBy(*keys, "n_values").agg(*map(recover_exact_value, output_cols))
