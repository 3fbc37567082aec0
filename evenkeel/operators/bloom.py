"""A distributed Bloom filter, stored as a DataFrame so that it scales beyond one machine.

All bits for a value fall in one 64-bit word, so building the filter is a grouped ``bit_or`` and
probing it is an equi-join on the word index.
"""

import functools
import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from evenkeel.functions.bits import BIT_INDEX_WIDTH, single_bit
from evenkeel.sources.tables import write_table

# Allocating 16 bits per value and setting five gives a false positive rate of about 0.5%.
VALUES_PER_WORD = 4
BITS_PER_VALUE = 5

# Maximum capacity of a broadcast filter, equivalent to 4 million words or 64 MB.
BROADCAST_CAPACITY = 2**24


@dataclass(frozen=True)
class BloomTable:
    """A sparse Bloom filter of ``n_words`` words. Stores only non-zero words, not the values."""

    words: DataFrame
    n_words: int

    @classmethod
    def build(cls, df: DataFrame, column: str, capacity: int) -> Self:
        """Build a filter from a column with at most ``capacity`` distinct non-null values."""
        n_words = max(1, math.ceil(capacity / VALUES_PER_WORD))
        value = col(column)
        words = (
            df.filter(value.isNotNull())
            .select(xxhash64(value).alias("_hash"))
            .groupBy(_word(n_words).alias("word"))
            .agg(bit_or(_bits()).alias("bits"))
        )
        return cls(words, n_words)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a filter written by ``save``."""
        words = spark.read.parquet(path)
        return cls(words, words.schema["word"].metadata["n_words"])

    def save(self, path: str) -> None:
        """Overwrite the Parquet directory at ``path``, storing ``n_words`` as schema metadata."""
        write_table(self.words.withMetadata("word", {"n_words": self.n_words}), path)

    def probe(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``, which is true for every inserted value and a few false positives.

        Duplicate values are shuffled to the same task, so deduplicate the input first.
        """
        might_contain = col("_bits").bitwiseAND(_bits()) == _bits()
        return (
            df.withColumn("_hash", xxhash64(column))
            .withColumn("_word", _word(self.n_words))
            .join(self.words.toDF("_word", "_bits"), "_word", "left")
            .select(*df.columns, coalesce(might_contain, lit(False)).alias(flag_col))
        )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    Use this to prune wide rows before a join. The broadcast filter's size is capped; beyond its
    capacity the false positive rate rises, but there are never false negatives.
    """
    bloom = BloomTable.build(keys_df, key, min(keys_df.count(), BROADCAST_CAPACITY))
    probed = BloomTable(broadcast(bloom.words), bloom.n_words).probe(
        df, key, "_is_likely"
    )
    return probed.filter("_is_likely").drop("_is_likely")


def _word(n_words: int) -> Column:
    return pmod(col("_hash"), lit(n_words))


def _bits() -> Column:
    # Rehash so that the bit positions are independent of the word index.
    rehashed = xxhash64("_hash")
    positions = (
        shiftright(rehashed, i * BIT_INDEX_WIDTH) for i in range(BITS_PER_VALUE)
    )
    return functools.reduce(
        lambda mask, bit: mask.bitwiseOR(bit), map(single_bit, positions)
    )
