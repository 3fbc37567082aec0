"""SimHash near-duplicate detection using a meet-in-the-middle join.

Two fingerprints within Hamming distance r share a bit-flip variant within ceil(r / 2) bits of
both. Each distinct fingerprint is exploded into these variants, which serve as the shuffle key.
Fingerprints are deduplicated first, so bucket size is bounded by the size of that Hamming ball
(65 fingerprints for r = 2), regardless of how large the duplicate groups are.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from evenkeel.llm.arrays import from_bits, to_bits
from evenkeel.llm.groups import assign_duplicate_groups
from evenkeel.llm.workers import map_texts
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import materialize
from evenkeel.plans.sizing import get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Each fingerprint expands to 2,081 variants at distance 4, and to 43,745 at distance 5.
_MAX_SUPPORTED_DISTANCE = 4

# Surrogate key that distinguishes rows even when their ids are null or duplicated.
_ROW_KEYS = ["id_hash", "row_hash"]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
    ``shingle_words`` is treated as a single shingle. Null and blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: list[str]) -> np.ndarray:
        bits = [_majority_bits(text, shingle_words) for text in texts]
        return from_bits(np.array(bits)).view(np.int64)

    return map_texts(text, compute_fingerprints, pa.int64())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, where edges link
    fingerprints within Hamming distance ``max_distance``. Null and blank texts are duplicates of
    each other. Duplicate rows are preserved. Rows with a null id are grouped normally, but are
    ignored when choosing the component id.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    groups = _group_fingerprints(fingerprints, max_distance).select(
        "node", "component_id"
    )
    return lookup_join(fingerprints, groups, "node", "left").select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the smallest ``doc_id`` is kept (nulls last). Ties are broken by row hash, and
    identical rows are deduplicated.
    """
    hashable_cols = (
        f"`{name.replace('`', '``')}`"
        for name, dtype in docs.dtypes
        if "map<" not in dtype
    )
    key_cols = xxhash64("doc_id").alias("id_hash"), xxhash64(*hashable_cols).alias(
        "row_hash"
    )
    node = simhash("text", shingle_words).alias("node")
    fingerprints = materialize(docs.select("doc_id", *key_cols, node))
    groups = _group_fingerprints(fingerprints, max_distance).select("node", "group")
    representatives = (
        lookup_join(fingerprints, groups, "node", "left")
        .groupBy(coalesce("group", "node"))
        .agg(F.min(struct(isnull("doc_id"), "doc_id", *_ROW_KEYS)).alias("winner"))
        .select("winner.*")
    )
    # Deduplicate on the join keys so the texts are shuffled once and the join reuses that shuffle.
    distinct_rows = docs.select(*key_cols, struct("*").alias("row")).dropDuplicates(
        _ROW_KEYS
    )
    return distinct_rows.join(representatives, _ROW_KEYS).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build (``node``, ``neighbour``) edges with the same components as an all-pairs comparison.

    ``node`` must contain distinct fingerprints. Each bucket links its members to one hub. The hub
    is within ``max_distance // 2`` bits of the variant, so it is within ``max_distance`` of every
    member.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")
    inner_radius = max_distance // 2
    node = col("node")
    flip_mask = col("flips")
    variant = col("variant")
    variants = fingerprints.select(
        "node", _bit_flip_masks(max_distance - inner_radius).alias("flips")
    )
    variants = variants.select(node.bitwiseXOR(flip_mask).alias("variant"), "flips")
    member = variant.bitwiseXOR(flip_mask)
    hub = F.min(when(bit_count(flip_mask) <= inner_radius, member))
    candidate_edges = variants.select(
        member.alias("node"), hub.over(Window.partitionBy("variant")).alias("neighbour")
    )
    distance = bit_count(node.bitwiseXOR(col("neighbour")))
    return candidate_edges.filter(distance.between(1, max_distance)).distinct()


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_copies")
        )
    )
    # Each fingerprint explodes into many rows, so repartition first to balance the tasks.
    repartitioned = nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    return assign_duplicate_groups(
        nodes, build_fingerprint_edges(repartitioned, max_distance)
    )


def _bit_flip_masks(radius: int) -> Column:
    """Generate one row per 64-bit mask with at most ``radius`` bits set."""
    combinations = (
        itertools.combinations(range(64), n_bits) for n_bits in range(radius + 1)
    )
    masks = [sum(1 << bit for bit in bits) for bits in itertools.chain(*combinations)]
    return explode(lit(np.array(masks, np.uint64).view(np.int64)))


def _majority_bits(text: str, shingle_words: int) -> np.ndarray:
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    digests = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    return to_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
