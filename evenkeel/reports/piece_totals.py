"""The join shared by the average revenue and target share reports, with a configurable strategy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from evenkeel.operators.joins import Join, JoinStrategy, plan_lookup_join

AGGREGATE_FIRST = "aggregate_first"
STRATEGIES = (AGGREGATE_FIRST, *(s for s in JoinStrategy if s is not JoinStrategy.AUTO))


def join_piece_totals(
    orders: DataFrame, dimension: DataFrame, key: str, strategy: str = AGGREGATE_FIRST
) -> Join:
    """Join ``dimension`` to quantities sold (``pieces``) and their order counts (``n_counted``).

    By default, orders are pre-aggregated by join key. This eliminates skew instead of
    redistributing it, and works for a dimension of any size. With a ``JoinStrategy``, orders are
    joined at row level. Sums over the result are the same either way.
    """
    pieces = col("num_pieces_sold")
    if strategy == AGGREGATE_FIRST:
        totals = orders.groupBy(key).agg(
            F.sum(pieces).alias("pieces"), count(pieces).alias("n_counted")
        )
        return Join(totals.join(dimension, key), AGGREGATE_FIRST)
    fact = orders.withColumns(
        {"pieces": pieces, "n_counted": pieces.isNotNull().cast("long")}
    )
    return plan_lookup_join(fact, dimension, key, strategy=strategy)
