"""Exact pairwise set intersection sizes, without enumerating the pairs that share each item."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, count, greatest, least, posexplode

from evenkeel.functions.bits import (
    WORD_BITS,
    single_bit,
    count_set_bits_by_position,
    word_index,
)
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.running import with_position
from evenkeel.plans.lineage import materialize


def index_owners(df: DataFrame, owner_col: str) -> DataFrame:
    """Return each owner's set ``size`` and a dense zero-based ``number``, for compact bitmaps."""
    sizes = df.groupBy(owner_col).agg(count("*").alias("size"))
    indexed = with_position(sizes, [owner_col], "number")
    return materialize(indexed.withColumn("number", col("number") - 1))


def set_overlaps(df: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Return ``owner_a`` < ``owner_b``, ``n_shared`` and ``n_either`` for owners sharing an item.

    ``df`` must contain distinct non-null (owner, item) pairs and is scanned several times.
    Owners are indexed, and each item's owners are packed into a bitmap of 64-bit words. Each
    input row then adds whole words to its owner's counters, so one row covers up to 64 other
    owners and is aggregated before the shuffle. Owner pairs are expanded only in the result.
    """
    owners = index_owners(df, owner_col)
    indexed = (
        lookup_join(df, owners.drop("size"), owner_col)
        .select(item_col, "number")
        .repartition(item_col)
    )
    bitmaps = indexed.groupBy(item_col, word_index(col("number")).alias("word")).agg(
        bit_or(single_bit(col("number"))).alias("partners")
    )
    intersections = (
        indexed.join(bitmaps, item_col)
        .filter(col("word") >= word_index(col("number")))
        .groupBy("number", "word")
        .agg(count_set_bits_by_position("partners").alias("counters"))
        .select("number", "word", posexplode("counters").alias("bit", "n_shared"))
        .withColumn("partner_number", col("word") * WORD_BITS + col("bit"))
        .filter((col("n_shared") > 0) & (col("number") < col("partner_number")))
    )
    return (
        intersections.join(owners, "number")
        .join(
            owners.toDF("partner", "partner_size", "partner_number"), "partner_number"
        )
        .select(
            least(owner_col, "partner").alias("owner_a"),
            greatest(owner_col, "partner").alias("owner_b"),
            "n_shared",
            (col("size") + col("partner_size") - col("n_shared")).alias("n_either"),
        )
    )
