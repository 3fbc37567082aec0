"""Hashed vocabulary for a text classifier, built with Spark from labelled examples.

Each word maps to two embeddings: its own and that of its most predictive stem, so unseen forms of
a known word are still recognised. Each bucket stores the full hash of its term, so the long tail
of rare words cannot be mistaken for predictive ones through bucket collisions.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, explode, inline, lit, pmod, struct

from evenkeel.llm.arrays import mix64
from evenkeel.llm.convnet import PADDING_INDEX
from evenkeel.llm.words import TokenizedTexts
from evenkeel.llm.workers import map_texts
from evenkeel.plans.lineage import materialize

_STEM_LENGTHS = range(3, 9)

# Sentinel hash for empty buckets and for stem lengths that exceed the word length.
_NO_HASH = 0

# Prior log odds that a word or stem is a positive-class marker, and the fraction of a marker's
# occurrences expected in positive examples.
_MARKER_LOG_ODDS = -10.0
_MARKER_PRECISION = 0.97

_OCCURRENCES_TYPE = pa.list_(pa.struct({"word": pa.string(), "context": pa.int16()}))


@dataclass(frozen=True)
class Vocabulary:
    """Each bucket's term hash (``owners``) and positive-class score from 0 to 1 (``hints``)."""

    owners: np.ndarray
    hints: np.ndarray

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Encode each word of each text as a (word bucket, best stem bucket) pair.

        Out-of-vocabulary terms map to ``PADDING_INDEX``. The best stem has the highest score in
        ``hints``, with ties going to the longest stem.
        """
        words = TokenizedTexts(texts)
        _, first_idx, inverse_idx, _ = np.unique_all(words.hashes())
        hashes = _word_and_stem_hashes(words, first_idx)
        buckets = 1 + hashes % (len(self.owners) - 1)
        buckets[(self.owners[buckets] != hashes) | (hashes == _NO_HASH)] = PADDING_INDEX
        stems = buckets[:, :0:-1]
        best_stem = np.where(stems == PADDING_INDEX, -1, self.hints[stems]).argmax(
            axis=1, keepdims=True
        )
        pairs = np.hstack(
            [buckets[:, :1], np.take_along_axis(stems, best_stem, axis=1)]
        )
        return np.split(pairs.astype(np.int32)[inverse_idx], words.first_of_text[1:-1])


def build_vocabulary(examples: DataFrame, n_buckets: int) -> Vocabulary:
    """Build a vocabulary of the words and stems that occur more than once in ``examples``.

    ``examples`` has ``text`` and ``label`` columns. Bucket collisions are resolved by highest
    positive-class score, then by highest frequency.
    """
    counts = materialize(_use_counts(examples).filter("n > 1"))
    base_rate = counts.agg((F.sum("n_marked") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    log_odds = (
        _MARKER_LOG_ODDS
        + counts.n_marked * math.log(_MARKER_PRECISION / base_rate)
        + (counts.n - counts.n_marked)
        * math.log((1 - _MARKER_PRECISION) / (1 - base_rate))
    )
    score = counts.n_marked / counts.n / (1 + exp(-log_odds))
    candidate = struct(F.round(score, 2).alias("hint"), "n", "hash")
    bucket = (1 + pmod("hash", lit(n_buckets - 1))).alias("bucket")
    top_terms = counts.groupBy(bucket).agg(F.max(candidate).alias("claim"))
    table = top_terms.select("bucket", "claim.hash", "claim.hint").toArrow()
    hashes = np.full(n_buckets, _NO_HASH, np.int64)
    scores = np.zeros(n_buckets, np.float32)
    bucket_idx = table["bucket"].to_numpy()
    hashes[bucket_idx], scores[bucket_idx] = (
        table["hash"].to_numpy(),
        table["hint"].to_numpy(),
    )
    return Vocabulary(hashes, scores)


def _use_counts(examples: DataFrame) -> DataFrame:
    """Count total (``n``) and positive-class (``n_marked``) occurrences per word or stem ``hash``.

    Occurrences are deduplicated by context. Otherwise, every rare word in a text with many near
    duplicates would look predictive. Stem counts are aggregated from word counts, so they add
    little shuffle data.
    """

    def hash_words_and_stems(tokens: list[str]) -> list[list[int]]:
        return _word_and_stem_hashes(
            TokenizedTexts(tokens), np.arange(len(tokens))
        ).tolist()

    occurrences = examples.select(
        "label", inline(map_texts("text", _first_occurrences, _OCCURRENCES_TYPE))
    ).distinct()
    word_counts = occurrences.groupBy("word").agg(
        F.sum("label").alias("n_marked"), count("*").alias("n")
    )
    return (
        word_counts.withColumn(
            "hash",
            explode(map_texts("word", hash_words_and_stems, pa.list_(pa.int64()))),
        )
        .filter(col("hash") != _NO_HASH)
        .groupBy("hash")
        .agg(F.sum("n_marked").alias("n_marked"), F.sum("n").alias("n"))
    )


def _first_occurrences(texts: list[str]) -> pa.Array:
    """Return each text's distinct words, with a hash of the bigram at their first occurrence."""
    words = TokenizedTexts(texts)
    first_idx = np.sort(
        np.unique(words.hashes() ^ mix64(words.text_numbers), return_index=True)[1]
    )
    tokens = pa.array(words.spellings(first_idx), pa.string())
    fields = [tokens, words.shingles(2)[0][first_idx].astype(np.int16)]
    occurrences = pa.StructArray.from_arrays(fields, ["word", "context"])
    return pa.ListArray.from_arrays(
        np.searchsorted(first_idx, words.first_of_text), occurrences
    )


def _word_and_stem_hashes(words: TokenizedTexts, indices: np.ndarray) -> np.ndarray:
    """Return one row per selected word: its hash, then its stem hashes from shortest to longest."""
    lengths = words.ends[indices] - words.starts[indices]
    stems = [
        np.where(lengths >= n, ~words.hashes(n, indices), _NO_HASH)
        for n in _STEM_LENGTHS
    ]
    return np.column_stack([words.hashes(chosen=indices), *stems]).view(np.int64)
