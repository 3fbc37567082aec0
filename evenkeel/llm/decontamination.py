"""Benchmark decontamination: find documents with an exact or near copy of a benchmark item.

Every item-length window of a document is compared by SimHash with the items of that length, and
candidates are verified by weighted shingle overlap. Spark computes the shingle weights and shards
the benchmark into indexes of bounded size. Each index is broadcast for one pass over the corpus,
which is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    log,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from evenkeel.llm.arrays import prefix_sums
from evenkeel.llm.window_index import WindowIndex
from evenkeel.llm.words import TokenizedTexts
from evenkeel.llm.workers import map_texts
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.running import with_running_sums
from evenkeel.plans.lineage import materialize

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "similarity": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)

# Weight of a shingle that occurs in only one item. Integer weights keep all sums exact.
_MAX_SHINGLE_WEIGHT = 64


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for matching a document window to a benchmark item.

    The window must contain at least ``min_similarity`` of the item's shingle weight, and their
    64-bit fingerprints must be within Hamming distance ``radius``. An exact copy has distance 0. A
    window with similarity 0.8 has a distance of about 9.5 +/- 3, so the default radius gives about
    98% recall even at the threshold. Shingles shared by many items, such as prompt boilerplate, are
    down-weighted. ``index_shingles`` limits the size of each broadcast; a larger benchmark takes
    more passes.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    index_shingles: int = 1_000_000


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add or replace a ``leaks`` column listing the benchmark items found in ``text``.

    Each entry has the ``item_id`` and the ``similarity``, ``start`` and ``end`` (in code points) of
    the best window, with ties going to the earliest. Case and punctuation are ignored. An item
    shorter than one shingle matches only a text of exactly those words. Texts and items that are
    null or have no words never match, and duplicate items count once. Duplicate rows and all other
    columns are preserved. An empty benchmark yields no leaks, and empty ``docs`` yields no rows.
    """
    leaks = array().cast(from_arrow_type(_LEAKS_TYPE))
    for pass_number, index in enumerate(_build_indexes(benchmark, rule)):
        if pass_number:
            docs = materialize(docs.withColumn("leaks", leaks))
            leaks = col("leaks")
        leaks = concat(leaks, _find_leaks(docs, index, rule))
    return docs.withColumn("leaks", leaks)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows in which ``with_leaks`` finds a leak, leaving the rest unchanged."""
    nested_docs = docs.select("text", struct("*").alias("row"))
    return (
        with_leaks(nested_docs, benchmark, rule)
        .where(size("leaks") == 0)
        .select("row.*")
    )


def _find_leaks(docs: DataFrame, index: WindowIndex, rule: LeakRule) -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    args = rule.shingle_words, rule.min_similarity
    return map_texts(
        "text", lambda texts: broadcast_index.value.search(texts, *args), _LEAKS_TYPE
    )


def _build_indexes(benchmark: DataFrame, rule: LeakRule) -> Iterator[WindowIndex]:
    """Yield one index per benchmark shard of at most ``index_shingles`` shingles plus one item."""
    item_shingles = _weighted_shingles(benchmark, rule)
    max_shard_id = item_shingles.agg(F.max("part")).first()[0]
    for shard_id in range(0 if max_shard_id is None else max_shard_id + 1):
        shard = (
            item_shingles.where(item_shingles.part == shard_id)
            .toArrow()
            .sort_by("place")
        )
        if shard.num_rows:
            _, first_indices, item_indices, _ = np.unique_all(shard["place"].to_numpy())
            yield WindowIndex(
                shard["item_id"].take(first_indices).to_pylist(),
                item_indices,
                shard["shingle"].to_numpy().view(np.uint64),
                shard["n_uses"].to_numpy(),
                shard["weight"].to_numpy(),
                rule.radius,
            )


def _weighted_shingles(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return one row per item and distinct shingle, weighted by its rarity in the benchmark."""

    def hash_shingles(texts: list[str]) -> pa.Array:
        tokenized = TokenizedTexts(texts)
        hashes, is_start = tokenized.shingles(rule.shingle_words)
        offsets = prefix_sums(is_start)[tokenized.first_of_text]
        return pa.ListArray.from_arrays(offsets, hashes[is_start].view(np.int64))

    shingles = map_texts("text", hash_shingles, pa.list_(pa.int64())).alias("shingles")
    items = benchmark.select(col("item_id").cast("long"), shingles).distinct()
    items = with_running_sums(items, ["item_id", "shingles"], size=size("shingles"))
    shard_id = floor(
        (items.running_size - size("shingles")) / rule.index_shingles
    ).alias("part")
    shingle_counts = (
        items.select(shard_id, "place", "item_id", explode("shingles").alias("shingle"))
        .groupBy("part", "place", "item_id", "shingle")
        .agg(count("*").alias("n_uses"))
    )
    weight = (
        ceil(_MAX_SHINGLE_WEIGHT / (1 + log(count("*")))).cast("short").alias("weight")
    )
    return materialize(
        lookup_join(
            shingle_counts, shingle_counts.groupBy("shingle").agg(weight), "shingle"
        )
    )
