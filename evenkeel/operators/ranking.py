"""Ranking, top-k selection and deduplication within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc_nulls_last, row_number, struct

from evenkeel.operators.skew import Keys, key_list


def with_dense_ranks(rows: DataFrame, group_by: Keys, value_col: str) -> DataFrame:
    """Add ``rank_asc`` and ``rank_desc``, the dense ranks of ``value_col`` within each group.

    Nulls rank lowest. One rank is derived from the other, so only one sort is needed. Each group
    is ranked in a single task, so pass aggregated rather than raw rows.
    """
    window = Window.partitionBy(*key_list(group_by))
    rank_desc = dense_rank().over(window.orderBy(desc_nulls_last(value_col)))
    rank_asc = F.max("rank_desc").over(window) + 1 - col("rank_desc")
    ranked = rows.withColumn("rank_desc", rank_desc)
    return ranked.select(*rows.columns, rank_asc.alias("rank_asc"), "rank_desc")


def top_per_group(
    rows: DataFrame,
    group_by: Keys,
    order_by: Sequence[Column | str],
    k: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the rows in the top ``k`` ranks of each group, with the rank in ``place``.

    Spark applies a rank filter in each map task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives a whole skewed group.
    """
    rank_func = dense_rank() if keep_ties else row_number()
    rank = rank_func.over(Window.partitionBy(*key_list(group_by)).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= k)


def greatest_per_key(
    rows: DataFrame, key: Keys, precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``precedence`` values (nulls lowest).

    This uses an aggregation, so keys with many versions are reduced before the shuffle.
    """
    keys = key_list(key)
    other_cols = [name for name in rows.columns if name not in (*keys, *precedence)]
    deduped = rows.groupBy(*keys).agg(
        F.max(struct(*precedence, *other_cols)).alias("_winner")
    )
    return deduped.select(*keys, "_winner.*").select(*rows.columns)
