"""Global row numbers and running totals without a single-partition sort.

The input is range-partitioned. Each partition is processed independently and then offset by the
totals of the preceding partitions. The offset table has one row per shuffle partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from evenkeel.plans.lineage import materialize

_RANGE = "_range"
_INDEX = "_index"
_ROW_SHIFT = "_row_shift"


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], position_col: str = "place"
) -> DataFrame:
    """Add a 1-based row number. Tied rows share a partition, so keep ties in ``order_by`` rare."""
    return with_running_sums(df, order_by, position_col)


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amount: Column,
    position_col: str = "place",
) -> DataFrame:
    """Add a row number and the ``running_total`` and ``grand_total`` of ``amount``."""
    return with_running_sums(df, order_by, position_col, sum=amount).withColumnsRenamed(
        {"running_sum": "running_total", "total_sum": "grand_total"}
    )


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    position_col: str = "place",
    **amounts: Column,
) -> DataFrame:
    """Add a row number, plus ``running_<name>`` and ``total_<name>`` for each amount."""
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_RANGE: spark_partition_id(), _INDEX: monotonically_increasing_id()}
        )
    )
    partition_totals = partitioned.groupBy(_RANGE).agg(
        count("*").alias("_n_rows"),
        F.max(_INDEX).alias("_last_index"),
        *(F.sum(amount).alias(name) for name, amount in amounts.items()),
    )
    offset_window = Window.orderBy(_RANGE)
    row_window = Window.partitionBy(_RANGE).orderBy(_INDEX)
    offsets = {_ROW_SHIFT: F.sum("_n_rows").over(offset_window) - col("_last_index")}
    output_cols = [(col(_INDEX) + col(_ROW_SHIFT)).alias(position_col)]
    for name, amount in amounts.items():
        offsets[f"_before_{name}"] = F.sum(name).over(offset_window) - col(name)
        offsets[f"total_{name}"] = F.sum(name).over(Window.partitionBy())
        running_sum = F.sum(amount).over(row_window) + col(f"_before_{name}")
        output_cols += [running_sum.alias(f"running_{name}"), col(f"total_{name}")]
    offsets_df = partition_totals.withColumns(offsets).select(_RANGE, *offsets)
    return partitioned.join(broadcast(offsets_df), _RANGE).select(
        *df.columns, *output_cols
    )
