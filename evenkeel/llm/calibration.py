"""Decision threshold tuning on held-out labelled scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

DEFAULT_THRESHOLD = 0.5

_N_STEPS = 100

# Shifting a threshold by 0.25 costs as much as one error, to avoid overfitting to a few rows.
_THRESHOLD_SHIFT_PENALTY = 4


def find_optimal_thresholds(
    scored: DataFrame, by: str, fn_cost: float = 1.0
) -> DataFrame:
    """Find the ``threshold`` on ``score`` that minimizes cost against ``label`` per ``by`` group.

    A false positive costs 1 and a false negative ``fn_cost``. Thresholds are searched in steps of
    0.01; ties go to the lower threshold.
    """
    score_bin = floor(col("score") * _N_STEPS).alias("step")
    label = col("label")
    counts = scored.groupBy(by, score_bin).agg(
        F.sum(label).alias("yes"), F.sum(1 - label).alias("no")
    )
    grid = counts.withColumn("cut", explode(sequence(lit(1), lit(_N_STEPS - 1))))
    errors = F.sum(when(grid.step < grid.cut, grid.yes * fn_cost).otherwise(grid.no))
    threshold = grid.cut / _N_STEPS
    cost = errors + _THRESHOLD_SHIFT_PENALTY * F.abs(threshold - DEFAULT_THRESHOLD)
    costs = grid.groupBy(by, "cut").agg(
        cost.alias("cost"), threshold.alias("threshold")
    )
    return costs.groupBy(by).agg(
        min_by("threshold", struct("cost", "cut")).alias("threshold")
    )
