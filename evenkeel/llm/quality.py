"""A k-nearest-neighbours (k-NN) classifier for document quality.

Each text is a bag of hashed terms from three feature groups: words, character class transitions
(case, digits, symbols, line breaks), and word lengths and repetitions. A truncated SVD of the
labelled sample projects these into a latent space. The sample's vectors are broadcast, and
documents are compared against all of them by batched matrix multiplication.
"""

import functools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.functions.draws import DEFAULT_SEED
from evenkeel.llm.arrays import prefix_sums, mix64, batch_slices
from evenkeel.llm.samples import bounded_sample, get_document_labels, get_sample_texts
from evenkeel.llm.words import LETTER_PLANES_END, TokenizedTexts
from evenkeel.llm.workers import map_texts

MIN_SCORE = 0.3
MAX_EXAMPLES = 6000

# Fallback score for non-blank texts when there are no training examples.
DEFAULT_SCORE = 0.5

_WORD_BUCKETS = 2048
_CHANGE_BUCKETS = 1024
_RHYTHM_BUCKETS = 64
_N_TERMS = _WORD_BUCKETS + _CHANGE_BUCKETS + _RHYTHM_BUCKETS
_SPARSE_ROW_TYPE = pa.list_(pa.struct({"term": pa.int16(), "weight": pa.float32()}))

# The class symbol for each Unicode category, and the characters that map to themselves.
_CATEGORY_TO_CHAR_CLASS = {
    "Lu": "A",
    "L": "a",
    "M": "a",
    "N": "0",
    "Z": " ",
    "Pi": '"',
    "Pf": '"',
}
_LITERAL_CHARS = b"\n\t.,;:!?'\"()-"

_SVD_STEPS = 4
_SVD_BLOCK_ROWS = 512

# Cosine similarities within this tolerance are treated as ties.
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """The SVD ``basis``, with the training examples' normalized ``vectors`` and ``labels``."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def embed(self, texts: list[str]) -> np.ndarray:
        """Return a unit-length embedding for each text, or a zero vector for blank text."""
        return _normalize_rows(_term_weights(texts) @ self.basis)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity."""
        has_content = np.array([bool(text) and not text.isspace() for text in texts])
        if not len(self.labels):
            return has_content * DEFAULT_SCORE
        similarities = self.embed(texts) @ self.vectors.T
        k = min(self.n_neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
        rows, neighbours = np.nonzero(
            similarities > np.maximum(kth_similarity - _EPSILON, _EPSILON)
        )
        weights = similarities[rows, neighbours]
        weighted_sums = np.bincount(rows, weights * self.labels[neighbours], len(texts))
        weighted_means = weighted_sums / np.maximum(
            np.bincount(rows, weights, len(texts)), _EPSILON
        )
        return has_content * weighted_means.round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_dims: int = 64,
    n_neighbours: int = 7,
) -> QualityModel:
    """Fit on at most ``max_examples`` documents with a ``quality`` label (0 or 1) in ``labels``.

    This limit also caps the broadcast size, at 5 MB by default. Null labels and IDs are skipped.
    Duplicate texts are merged into one example with their mean label so they cannot dominate the
    vote.
    """
    sample = bounded_sample(
        get_document_labels(docs, labels, "quality"), max_examples, "doc_id"
    )
    examples = get_sample_texts(docs, sample).select(
        "draw",
        "label",
        map_texts("text", _sparse_term_weights, _SPARSE_ROW_TYPE).alias("terms"),
    )
    table = examples.toArrow().sort_by("draw")
    terms = table["terms"].combine_chunks()
    basis = _compute_svd_basis(terms, n_dims)
    vectors = np.vstack(
        [np.zeros((0, n_dims)), *(block @ basis for block in _iter_dense_blocks(terms))]
    )
    return QualityModel(
        basis, _normalize_rows(vectors), table["label"].to_numpy(), n_neighbours
    )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Score quality from 0 to 1, based only on the full text. Null and blank texts score 0.

    All examples tied with the k-th neighbour are included. If the model has no examples, non-blank
    texts get ``DEFAULT_SCORE``.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(
        text, lambda texts: broadcast_model.value.scores(texts), pa.float64()
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter ``docs`` to rows whose text scores at least ``min_score``, preserving all columns.

    Null and blank texts are dropped, and duplicate rows are kept or dropped together. Empty input
    returns an empty DataFrame.
    """
    return docs.filter(quality_score(col("text"), model) >= min_score)


def _term_weights(texts: list[str]) -> np.ndarray:
    """Return square roots of relative term frequencies, giving each feature group unit L2 norm."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    text_indices = words.text_numbers
    char_classes = _char_class_table().take(words.codes)
    transitions = np.flatnonzero(char_classes[1:] != char_classes[:-1])
    transition_terms = mix64(
        char_classes[transitions].astype(np.uint64) << np.uint64(32)
        | char_classes[transitions + 1]
    )
    transitions_per_text = np.diff(np.searchsorted(transitions, words.text_starts - 1))
    feature_groups = [
        (text_indices, hashes, _WORD_BUCKETS),
        (
            np.repeat(np.arange(len(texts)), transitions_per_text),
            transition_terms,
            _CHANGE_BUCKETS,
        ),
        (text_indices, _length_and_repetition_terms(words, hashes), _RHYTHM_BUCKETS),
    ]
    frequencies = []
    for rows, terms, n_buckets in feature_groups:
        flat_indices = rows * n_buckets + (terms.view(np.int64) & (n_buckets - 1))
        counts = np.bincount(flat_indices, minlength=len(texts) * n_buckets).reshape(
            -1, n_buckets
        )
        frequencies.append(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.sqrt(np.hstack(frequencies))


def _length_and_repetition_terms(
    words: TokenizedTexts, hashes: np.ndarray
) -> np.ndarray:
    """Encode each word's length and whether it repeats the previous word or an earlier trigram."""
    text_hashes = mix64(words.text_numbers)
    is_repeated_word = np.diff(hashes ^ text_hashes, prepend=np.uint64(0)) == 0
    is_repeated_trigram = np.ones(len(hashes), bool)
    is_repeated_trigram[
        np.unique(words.shingles(3)[0] ^ text_hashes, return_index=True)[1]
    ] = False
    return (
        np.minimum(words.ends - words.starts, 15) * 4
        + is_repeated_word * 2
        + is_repeated_trigram
    )


@functools.cache
def _char_class_table() -> np.ndarray:
    """Map each code point to a class: uppercase, letter, digit, space, punctuation or symbol."""
    table = np.full(sys.maxunicode + 1, ord("#"), np.uint8)
    for code in range(LETTER_PLANES_END):
        category = unicodedata.category(chr(code))
        table[code] = ord(
            _CATEGORY_TO_CHAR_CLASS.get(category)
            or _CATEGORY_TO_CHAR_CLASS.get(category[0], "#")
        )
    table[list(_LITERAL_CHARS)] = list(_LITERAL_CHARS)
    return table


def _sparse_term_weights(texts: list[str]) -> pa.Array:
    weights = _term_weights(texts)
    rows, terms = np.nonzero(weights)
    fields = [terms.astype(np.int16), weights[rows, terms].astype(np.float32)]
    offsets = prefix_sums(np.count_nonzero(weights, axis=1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["term", "weight"])
    )


def _iter_dense_blocks(terms: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield the sparse term weights as dense blocks of rows."""
    for batch_slice in batch_slices(len(terms), _SVD_BLOCK_ROWS):
        rows = terms[batch_slice]
        row_indices = np.repeat(np.arange(len(rows)), rows.value_lengths())
        block = np.zeros((len(rows), _N_TERMS))
        block[row_indices, rows.flatten().field("term")] = rows.flatten().field(
            "weight"
        )
        yield block


def _compute_svd_basis(terms: pa.ListArray, n_dims: int) -> np.ndarray:
    """Compute an orthonormal basis of the top right singular vectors by subspace iteration."""
    basis = np.random.default_rng(DEFAULT_SEED).standard_normal((_N_TERMS, n_dims))
    for _ in range(_SVD_STEPS):
        products = (block.T @ (block @ basis) for block in _iter_dense_blocks(terms))
        basis = np.linalg.qr(sum(products, np.zeros_like(basis))).Q
    return basis


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), _EPSILON)
