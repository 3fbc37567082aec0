"""Deterministic, size-limited sampling of labelled rows for classifier training."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32

from evenkeel.functions.draws import DEFAULT_SEED, random_fraction
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import materialize

_N_FOLDS = 5


def is_held_out(key: Column) -> Column:
    """Return whether a row is in the 20% holdout set; false for a null key."""
    return (crc32(key.cast("string").cast("binary")) % _N_FOLDS).eqNullSafe(0)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample the ``max_rows`` rows with the smallest ``draw``, a hash of their unique ``key_cols``.

    Rows are prefiltered so the final sort handles only slightly more than the sample size.
    """
    fraction = (max_rows + 10 * math.sqrt(max_rows) + 50) / max(df.count(), 1)
    hashed_df = df.withColumn(
        "draw", random_fraction(DEFAULT_SEED, "sample", *key_cols)
    )
    return hashed_df.filter(col("draw") < fraction).orderBy("draw").limit(max_rows)


def get_document_labels(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for each labelled document, averaging multiple labels.

    Unlabelled document IDs are shuffled only if the labels are too large to broadcast.
    """
    valid_labels = labels.filter(col(label_col).isNotNull() & col("doc_id").isNotNull())
    mean_labels = valid_labels.groupBy("doc_id").agg(
        avg(col(label_col).cast("double")).alias("label")
    )
    return materialize(
        lookup_join(docs.select("doc_id"), mean_labels, "doc_id").distinct()
    )


def get_sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return a bounded sample's distinct texts with their minimum ``draw`` and mean ``label``.

    If several rows share an ID, the lexicographically smallest text is used.
    """
    sampled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    texts = sampled_docs.groupBy("doc_id", "draw", "label").agg(
        F.min("text").alias("text")
    )
    return texts.groupBy("text").agg(
        F.min("draw").alias("draw"), avg("label").alias("label")
    )
