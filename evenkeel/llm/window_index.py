"""Sliding-window search for passages that are similar to benchmark items.

Each shingle contributes to a SimHash according to its benchmark weight, so shingles absent from
the benchmark are ignored. An edit therefore affects a window's fingerprint only through the
shingles it removes. Windows whose total weight is too low to pass verification are pruned before
fingerprinting.

Fingerprint lookup uses multi-index hashing (Norouzi, Punjani and Fleet, 2012): two fingerprints
within Hamming distance r differ by at most r // 8 bits in at least one of their eight bytes.
"""

from collections.abc import Iterator

import numpy as np

from evenkeel.llm.arrays import (
    expand_ranges,
    from_bits,
    prefix_sums,
    batch_slices,
    to_bits,
)
from evenkeel.llm.words import TokenizedTexts

_N_BLOCKS = 8

# Approximate number of (window, item shingle) pairs held in memory at once.
_BATCH_SIZE = 2**22

_FILTER_SLOTS_PER_SHINGLE = 32

Match = tuple[int | None, float, int, int]


class WindowIndex:
    """Similarity search index over benchmark items.

    ``item_ids`` has one entry per item. The arrays have one entry per distinct (item, shingle)
    pair: the item index, ascending from 0, and the shingle's hash, count and integer weight.
    """

    def __init__(
        self,
        item_ids: list[int | None],
        items: np.ndarray,
        shingles: np.ndarray,
        counts: np.ndarray,
        weights: np.ndarray,
        radius: int,
    ):
        self._item_ids, self._radius = item_ids, radius
        self._shingles, first_idx, terms = np.unique_all(shingles)[:3]
        self._weights = weights[first_idx]
        self._filter = np.zeros(
            _FILTER_SLOTS_PER_SHINGLE << len(first_idx).bit_length(), bool
        )
        self._filter[self._slots(self._shingles)] = True
        self._uses, order = np.unique(
            items * len(self._shingles) + terms, return_index=True
        )
        self._use_counts = counts[order]
        self._item_weights = np.bincount(items, counts * weights)
        lengths = np.bincount(items, counts).astype(np.int64)
        self._lengths, _, length_idx, items_per_length = np.unique_all(lengths)
        self._lightest = np.full(len(self._lengths), np.inf)
        np.minimum.at(self._lightest, length_idx, self._item_weights)
        self._windows_per_slab = 1 + _BATCH_SIZE // int(
            (items_per_length * self._lengths).max()
        )
        bits = to_bits(self._shingles).T
        bit_weights = np.column_stack(
            [np.bincount(items, counts * weights * bit[terms]) for bit in bits]
        )
        self._prints = from_bits(2 * bit_weights > self._item_weights[:, None])
        byte_values = np.arange(256)
        flip_masks = byte_values[np.bitwise_count(byte_values) <= radius // _N_BLOCKS]
        keys = (_block_keys(self._prints, length_idx)[:, :, None] ^ flip_masks).ravel()
        self._bucket_items = (np.argsort(keys) // (_N_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        n_buckets = len(self._lengths) * _N_BLOCKS * 256
        self._bucket_starts = prefix_sums(np.bincount(keys, minlength=n_buckets))

    def search(
        self, texts: list[str], width: int, min_similarity: float
    ) -> list[list[Match]]:
        """Return (item id, similarity, start, end) of the best window per text and matched item."""
        words = TokenizedTexts(texts)
        positions, terms = self._known_shingles(words, width)
        signs = 2 * to_bits(self._shingles[terms]).view(np.int8) - 1
        bit_sums = prefix_sums(signs * self._weights[terms, None], np.int32)
        best_by_text = [{} for _ in texts]
        for length_idx, starts, ends in self._windows(
            words, positions, terms, min_similarity
        ):
            fingerprints = from_bits(bit_sums[ends] - bit_sums[starts] > 0)
            windows, items = self.near(fingerprints, length_idx)
            similarities = self._similarities(
                terms, starts[windows], ends[windows], items
            )
            for pair in np.flatnonzero(similarities >= min_similarity):
                window, item = windows[pair], items[pair]
                first = positions[starts[window]]
                last = positions[ends[window] - 1]
                matches, candidate = best_by_text[words.text_numbers[first]], (
                    -similarities[pair],
                    first,
                    last,
                )
                matches[item] = min(candidate, matches.get(item, candidate))
        return [
            self._matches(words, width, text_idx, matches)
            for text_idx, matches in enumerate(best_by_text)
        ]

    def near(
        self, fingerprints: np.ndarray, length_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return all (window, item) index pairs of the same length within the Hamming radius."""
        keys = _block_keys(fingerprints, length_idx).ravel()
        probes, entries = expand_ranges(
            self._bucket_starts[keys], self._bucket_starts[keys + 1]
        )
        windows = probes // _N_BLOCKS
        items = self._bucket_items[entries]
        in_radius = (
            np.bitwise_count(fingerprints[windows] ^ self._prints[items])
            <= self._radius
        )
        n_items = len(self._prints)
        return np.divmod(
            np.unique(windows[in_radius] * n_items + items[in_radius]), n_items
        )

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (len(self._filter) - 1)

    def _known_shingles(
        self, words: TokenizedTexts, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and term index of each benchmark shingle in the texts."""
        shingles, is_start = words.shingles(width)
        positions = np.flatnonzero(self._filter[self._slots(shingles)] & is_start)
        terms, is_known = _search_sorted(self._shingles, shingles[positions])
        return positions[is_known], terms[is_known]

    def _windows(
        self,
        words: TokenizedTexts,
        positions: np.ndarray,
        terms: np.ndarray,
        min_similarity: float,
    ) -> Iterator[np.ndarray]:
        """Yield batches of windows with enough weight to reach ``min_similarity``.

        Each window is a length index and a range of benchmark shingle occurrences. Only windows
        that start at a benchmark shingle are needed, since any other contains a subset of the
        shingles in one of those.
        """
        cumulative_weights = prefix_sums(self._weights[terms])
        text_ends = words.first_of_text[1:][words.text_numbers[positions]]
        for batch in batch_slices(
            len(positions), 1 + _BATCH_SIZE // 16 // len(self._lengths)
        ):
            starts = np.arange(len(positions))[batch]
            end_positions = np.minimum(
                positions[batch, None] + self._lengths, text_ends[batch, None]
            )
            ends = np.searchsorted(positions, end_positions)
            window_weights = cumulative_weights[ends] - cumulative_weights[starts, None]
            rows, length_idx = np.nonzero(
                window_weights / self._lightest >= min_similarity
            )
            windows = np.array([length_idx, starts[rows], ends[rows, length_idx]])
            yield from (
                windows[:, chunk]
                for chunk in batch_slices(len(rows), self._windows_per_slab)
            )

    def _similarities(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Compute the weighted containment of each item's shingle multiset in its window."""
        n_terms = len(self._shingles)
        pairs, occurrence_idx = expand_ranges(starts, ends)
        pair_term_keys, counts = np.unique(
            pairs * n_terms + terms[occurrence_idx], return_counts=True
        )
        pairs, window_terms = np.divmod(pair_term_keys, n_terms)
        item_term_idx, is_shared = _search_sorted(
            self._uses, items[pairs] * n_terms + window_terms
        )
        overlap_counts = np.minimum(counts, self._use_counts[item_term_idx]) * is_shared
        overlap_weights = np.bincount(
            pairs, overlap_counts * self._weights[window_terms], len(items)
        )
        return overlap_weights / self._item_weights[items]

    def _matches(
        self, words: TokenizedTexts, width: int, text_idx: int, matches: dict
    ) -> list[Match]:
        text_offset = words.text_starts[text_idx]
        end_word_idx = words.first_of_text[text_idx + 1]
        return [
            (
                self._item_ids[item],
                -negated_similarity,
                words.starts[first] - text_offset,
                words.ends[min(last + width, end_word_idx) - 1] - text_offset,
            )
            for item, (negated_similarity, first, last) in sorted(matches.items())
        ]


def _block_keys(fingerprints: np.ndarray, length_idx: np.ndarray) -> np.ndarray:
    """Return the bucket key for each byte of each fingerprint, partitioned by item length."""
    blocks = length_idx[:, None] * _N_BLOCKS + np.arange(_N_BLOCKS)
    return blocks * 256 + fingerprints.view(np.uint8).reshape(-1, _N_BLOCKS)


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted array, returning each value's position and whether it was found."""
    positions = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    return positions, sorted_array[positions] == values
