"""Join and union helpers. Joins broadcast the dimension if it fits and use salting otherwise."""

import functools
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from evenkeel.operators.skew import Keys, SaltingPlan, key_list
from evenkeel.plans.lineage import materialize
from evenkeel.plans.sizing import fits_broadcast

# Size limit for explicitly requested broadcasts, regardless of the session's threshold.
REQUESTED_BROADCAST_BYTES = 64 * 2**20


class JoinStrategy(StrEnum):
    """Join execution strategy. All strategies return the same rows."""

    AUTO = "auto"
    """Broadcast up to the session's threshold; otherwise use a salted join."""

    BROADCAST = "broadcast"
    """Broadcast up to ``REQUESTED_BROADCAST_BYTES``; otherwise use a salted join."""

    HOT_BROADCAST = "hot_broadcast"
    """Broadcast the dimension rows for hot keys and shuffle only the remaining keys.

    This scans the fact table once more than salting, and pays off when most rows have hot keys.
    """

    SALTED = "salted"
    """Salt hot keys to distribute them across partitions."""

    SHUFFLE = "shuffle"
    """Plain sort-merge join that leaves skew to adaptive query execution; used as a baseline."""


class Join(NamedTuple):
    """The joined DataFrame and the strategy selected after size checks."""

    rows: DataFrame
    strategy: str


def lookup_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: Keys,
    how: str = "inner",
    strategy: JoinStrategy | str = JoinStrategy.AUTO,
    count_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a possibly skewed ``fact`` to a possibly large ``dimension``.

    Salting needs one extra scan of the fact's join keys. If ``fact`` is expensive to compute,
    pass a cheaper DataFrame with the same skew as ``count_keys_in``.
    """
    return plan_lookup_join(fact, dimension, on, how, strategy, count_keys_in).rows


def plan_lookup_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: Keys,
    how: str = "inner",
    strategy: JoinStrategy | str = JoinStrategy.AUTO,
    count_keys_in: DataFrame | None = None,
) -> Join:
    """Build the same join as ``lookup_join`` and also return the selected strategy."""
    keys = key_list(on)
    strategy = JoinStrategy(strategy)
    if strategy is JoinStrategy.SHUFFLE:
        return Join(fact.join(dimension.hint("merge"), keys, how), strategy)
    limits = {
        JoinStrategy.AUTO: None,
        JoinStrategy.BROADCAST: REQUESTED_BROADCAST_BYTES,
    }
    if strategy in limits and fits_broadcast(dimension, limits[strategy]):
        return Join(fact.join(broadcast(dimension), keys, how), JoinStrategy.BROADCAST)
    salting = SaltingPlan.proportional(
        fact if count_keys_in is None else count_keys_in, keys
    )
    if strategy is JoinStrategy.HOT_BROADCAST:
        return _broadcast_join_hot_keys(fact, dimension, how, salting.frozen())
    return Join(salting.join(fact, dimension, how), JoinStrategy.SALTED)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def _broadcast_join_hot_keys(
    fact: DataFrame, dimension: DataFrame, how: str, salting: SaltingPlan
) -> Join:
    salting.require_joinable(fact, dimension, how)
    hot_dimension, cold_dimension = salting.split(dimension)
    # There are few hot keys, but their rows may still be too many or too wide to broadcast.
    hot_dimension = materialize(hot_dimension)
    if not fits_broadcast(hot_dimension, REQUESTED_BROADCAST_BYTES):
        return Join(salting.join(fact, dimension, how), JoinStrategy.SALTED)
    hot_facts, cold_facts = salting.split(fact)
    hot_joined = hot_facts.join(broadcast(hot_dimension), salting.keys, how)
    cold_joined = cold_facts.join(cold_dimension, salting.keys, how)
    return Join(hot_joined.union(cold_joined), JoinStrategy.HOT_BROADCAST)
