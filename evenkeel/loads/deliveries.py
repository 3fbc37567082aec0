"""Split historical data into incremental loads, in arrival order, for backfills."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# Default load boundaries. Each date starts a new load.
DEFAULT_LOAD_STARTS = (date(2024, 2, 26), date(2024, 3, 25))


def split_by_arrival(
    orders: DataFrame, load_starts: Sequence[date]
) -> dict[str, DataFrame]:
    """Split orders into loads keyed by name, in arrival order. Each row is in exactly one load."""
    if "loaded_at" not in orders.columns:
        raise ValueError(
            "this job needs orders with loaded_at, which CSV exports do not have"
        )
    loads = {}
    name, remaining = _format_load_name(None), orders
    for day in sorted(set(load_starts)):
        is_earlier = col("loaded_at") < lit(day).cast("timestamp_ntz")
        loads[name] = remaining.filter(is_earlier)
        name = _format_load_name(day)
        remaining = remaining.filter(~is_earlier)
    loads[name] = remaining
    return loads


def load_name(arrival_date: Column, load_starts: Sequence[date]) -> Column:
    """Return the name of the load that ``split_by_arrival`` assigns to ``arrival_date``."""
    starts_desc = sorted(load_starts, reverse=True)
    candidates = (
        when(arrival_date >= day, _format_load_name(day)) for day in starts_desc
    )
    return coalesce(*candidates, lit(_format_load_name(None)))


def split_by_sequence(feed: DataFrame, seq_col: str, n_loads: int) -> list[DataFrame]:
    """Split a feed into ``n_loads`` equal ranges of ``seq_col``. An empty feed has no loads."""
    if n_loads < 1:
        raise ValueError("n_loads must be at least 1")
    min_seq, max_seq = feed.agg(F.min(seq_col), F.max(seq_col)).first()
    if min_seq is None:
        return []
    bounds = [
        min_seq + (max_seq + 1 - min_seq) * i // n_loads for i in range(n_loads + 1)
    ]
    return [
        feed.filter(col(seq_col).between(start, end - 1))
        for start, end in pairwise(bounds)
    ]


def _format_load_name(start: date | None) -> str:
    return f"from-{start}" if start else "initial"
