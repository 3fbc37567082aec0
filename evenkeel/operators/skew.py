"""Hot key detection and key salting for skewed shuffle joins."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from evenkeel.functions.predicates import all_not_null
from evenkeel.plans.lineage import materialize
from evenkeel.plans.sizing import get_shuffle_partitions
from evenkeel.sources.schemas import ROW_TAG

# Defaults for fixed salting: the number of hot keys and the number of salt buckets per key.
HOT_KEY_COUNT = 100
SALT_COUNT = 101

SALT = "_salt"
IS_HOT = "_is_hot"

_N_ROWS = "_n_rows"
_N_SALTS = "_n_salts"

# Salt buckets are hash-partitioned, so each partition needs several to balance the load.
_SALT_BUCKETS_PER_PARTITION = 16

_HOT_PARTITION_SHARE = 0.5
_ROWS_PER_SAMPLED_ROW = 100

Keys = str | Sequence[str]


def key_list(on: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [on] if isinstance(on, str) else list(on)


def row_hash(df: DataFrame) -> Column:
    """Return a hash that distributes a key's rows and is stable across task retries.

    Uses the row tag if present. Otherwise hashes all non-map columns and the source partition
    id, so exact duplicates keep their existing spread. Unlike a random number, neither depends
    on the order in which a task receives its rows.
    """
    if ROW_TAG in df.columns:
        return col(ROW_TAG)
    hashable_cols = (f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype)
    return xxhash64(spark_partition_id(), *hashable_cols)


def most_frequent_keys(
    df: DataFrame, on: Keys, top_k: int, count_col: str = "cnt"
) -> DataFrame:
    """Return the ``top_k`` keys by row count, including null. Ties sort by key, nulls last."""
    keys = key_list(on)
    counts = df.groupBy(*keys).agg(count("*").alias(count_col))
    return counts.orderBy(desc(count_col), *map(asc_nulls_last, keys)).limit(top_k)


@dataclass(frozen=True)
class SaltingPlan:
    """The hot keys of a fact table and the number of salt buckets for each.

    Each fact row with a hot key is assigned one salt, and the matching dimension rows are
    replicated for every salt. Joining on key and salt returns the same rows as an unsalted join
    without sending an entire hot key to one task. Only the bounded hot key list is broadcast.
    """

    keys: list[str]
    hot: DataFrame

    @classmethod
    def fixed(
        cls,
        fact: DataFrame,
        on: Keys,
        top_k: int = HOT_KEY_COUNT,
        n_salts: int = SALT_COUNT,
    ) -> Self:
        """Assign ``n_salts`` salt buckets to each of the ``top_k`` most frequent keys."""
        if n_salts < 1:
            raise ValueError("n_salts must be at least 1")
        keys = key_list(on)
        hot_keys = most_frequent_keys(fact, keys, top_k, _N_ROWS)
        return cls(keys, hot_keys.select(*keys, lit(n_salts).alias(_N_SALTS)))

    @classmethod
    def proportional(
        cls, fact: DataFrame, on: Keys, n_partitions: int | None = None
    ) -> Self:
        """Assign salt buckets to each hot key in proportion to its row count.

        ``n_partitions`` defaults to the session's shuffle partition count. A key is hot if it
        fills at least half an average partition. There are at most two such keys per partition,
        so a filter finds them without ranking. Tagged tables are counted on a deterministic
        sample, which cannot miss a key large enough to cause a straggler task.
        """
        keys = key_list(on)
        partition_count = n_partitions or get_shuffle_partitions(fact.sparkSession)
        if ROW_TAG in fact.columns:
            fact = fact.filter(col(ROW_TAG) % _ROWS_PER_SAMPLED_ROW == 0)
        # Filtering out null keys gives both uses of the counts the same plan, so they share a scan.
        counts = (
            fact.filter(all_not_null(*keys))
            .groupBy(*keys)
            .agg(count("*").alias(_N_ROWS))
        )
        partitions_filled = (
            col(_N_ROWS) * partition_count / counts.agg(F.sum(_N_ROWS)).scalar()
        )
        n_salts = ceil(partitions_filled * _SALT_BUCKETS_PER_PARTITION).cast("int")
        hot_keys = counts.filter(partitions_filled >= _HOT_PARTITION_SHARE)
        return cls(keys, hot_keys.select(*keys, n_salts.alias(_N_SALTS)))

    def frozen(self) -> Self:
        """Return a copy of the plan with its hot keys materialized for reuse across actions."""
        return replace(self, hot=materialize(self.hot))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a hot or null key and all remaining rows."""
        annotated = self._with_salt_count(df)
        is_cold = isnull(_N_SALTS) & all_not_null(*self.keys)
        return annotated.filter(~is_cold).drop(_N_SALTS), annotated.filter(
            is_cold
        ).drop(_N_SALTS)

    def salt(self, fact: DataFrame) -> DataFrame:
        """Add ``IS_HOT`` and ``SALT`` (0 unless the key is hot). Null keys are never hot."""
        salt = coalesce(pmod(row_hash(fact), col(_N_SALTS)).cast("int"), lit(0))
        joined = self._with_salt_count(fact)
        return joined.withColumns({IS_HOT: col(_N_SALTS).isNotNull(), SALT: salt}).drop(
            _N_SALTS
        )

    def spread(self, fact: DataFrame) -> DataFrame:
        """Add ``SALT`` for a shuffle. Null keys never match, so they can take any salt."""
        salt = when(all_not_null(*self.keys), col(SALT)).otherwise(
            F.hash(row_hash(fact))
        )
        return self.salt(fact).withColumn(SALT, salt).drop(IS_HOT)

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate hot key rows once per ``SALT`` value; other rows appear once, with salt 0."""
        salts = sequence(lit(0), coalesce(col(_N_SALTS) - 1, lit(0)))
        return (
            self._with_salt_count(dimension)
            .withColumn(SALT, explode(salts))
            .drop(_N_SALTS)
        )

    def join(
        self, fact: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Return a salted inner or left join, equivalent to ``fact.join(dimension, keys, how)``."""
        self.require_joinable(fact, dimension, how)
        return (
            self.spread(fact)
            .join(self.replicate(dimension), [*self.keys, SALT], how)
            .drop(SALT)
        )

    def require_joinable(self, fact: DataFrame, dimension: DataFrame, how: str) -> None:
        """Raise if handling hot keys separately could change the join result."""
        if how not in ("inner", "left"):
            raise ValueError(f"a join on hot keys is 'inner' or 'left', not {how!r}")
        # An implicit cast can make two hot keys equal ('7' and '07'), which would duplicate rows.
        for key in self.keys:
            types = {fact.schema[key].dataType, dimension.schema[key].dataType}
            if len(types) > 1 and not all(
                isinstance(dtype, IntegralType) for dtype in types
            ):
                raise TypeError(f"cast the join key {key} to one type on both sides")

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self.hot), self.keys, "left")


def salted_join(
    fact: DataFrame, dimension: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join two tables of any size, salting the hot keys of ``fact`` to mitigate skew."""
    return SaltingPlan.proportional(fact, on).join(fact, dimension, how)
