"""Geometry for the pigeonhole similarity join: rotation, blocks, grid cells and per-tile matching.

Unit vectors with cosine similarity c have squared distance 2 - 2c. When they are split into m equal
blocks, at least one block contributes at most 1/m of that distance. Vectors are rotated first to
spread differences evenly across blocks, which reduces false positives. Rotated coordinates are
quantized to integers, and the distance bound is widened to cover the rounding error. This makes
sums exact, so all tasks agree on which task a pair is assigned to.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from evenkeel.llm.arrays import expand_ranges, mix64, batch_slices

# Norm of a unit vector in quantized coordinates.
_QUANTIZATION_SCALE = 2.0**20

_N_ROTATIONS = 3
_SWEEP_ROWS = 256


@dataclass(frozen=True)
class Tile:
    """One task's vectors, each rescaled by a power of two, and their rotated, quantized blocks."""

    vectors: np.ndarray
    blocks: np.ndarray


class Subspaces:
    """Splits ``n_dims``-dimensional vectors into blocks, each with about ``n_cells`` grid cells."""

    def __init__(self, n_dims: int, n_cells: int, block_dims: int, threshold: float):
        self.threshold = threshold
        self.padded_dims = 1 << (n_dims - 1).bit_length()
        self.block_dims = min(block_dims, self.padded_dims)
        self.n_blocks = self.padded_dims // self.block_dims
        max_distance = (
            _QUANTIZATION_SCALE * math.sqrt(2 - 2 * threshold)
            + math.sqrt(self.padded_dims)
            + 1
        )
        self.budget = max_distance**2 / self.n_blocks
        self._borders = self._cut_axes(n_cells)

    def tile(self, vectors: np.ndarray) -> Tile:
        """Rotate and quantize finite, non-zero vectors. Each row is processed independently."""
        vectors = vectors.astype(np.float64)
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        rotated = np.zeros((len(vectors), self.padded_dims))
        rotated[:, : vectors.shape[1]] = vectors / _norms(vectors)[:, None]
        hashes = mix64(np.arange(1, _N_ROTATIONS * self.padded_dims + 1))
        for signs in np.where(hashes % 2, 1.0, -1.0).reshape(_N_ROTATIONS, -1):
            rotated = _hadamard_transform(rotated * signs)
        return Tile(
            vectors,
            np.rint(rotated * _QUANTIZATION_SCALE).reshape(
                -1, self.n_blocks, self.block_dims
            ),
        )

    def cells(self, tile: Tile) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each block, assign every row to all grid cells within half the block's radius.

        Both vectors of a candidate pair are within that distance of their midpoint, so both are
        assigned to the cell that contains it.
        """
        half_radius = math.sqrt(self.budget) / 2 + 1
        for block in range(self.n_blocks):
            rows = np.arange(len(tile.vectors))
            cells = np.zeros_like(rows)
            sq_dist = np.zeros(len(rows))
            for axis, bin_edges in enumerate(self._borders):
                x = tile.blocks[rows, block, axis]
                first_bin = _bin_index(bin_edges, x - half_radius)
                last_bin = _bin_index(bin_edges, x + half_radius)
                row_idx, bin_idx = expand_ranges(first_bin, last_bin + 1)
                delta = x[row_idx] - np.clip(
                    x[row_idx], bin_edges[bin_idx], bin_edges[bin_idx + 1]
                )
                sq_dist = sq_dist[row_idx] + delta**2
                in_range = sq_dist <= half_radius**2
                cells = cells[row_idx] * (len(bin_edges) - 1) + bin_idx
                rows = rows[row_idx][in_range]
                cells = cells[in_range]
                sq_dist = sq_dist[in_range]
            yield block, rows, cells

    def links(
        self,
        tile: Tile,
        left: np.ndarray,
        right: np.ndarray | None,
        block: int,
        cell: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of verified (``left``, ``right``) row pairs assigned to this cell.

        If ``right`` is None, ``left`` is self-joined. A sweep along the block's last axis, which
        has the fewest grid bins, compares only rows within the radius on that axis.
        """
        x = tile.blocks[:, block, -1]
        radius = math.sqrt(self.budget) + 1
        is_self_join = right is None
        left = left[np.argsort(x[left])]
        right = left if is_self_join else right[np.argsort(x[right])]
        for batch in batch_slices(len(left), _SWEEP_ROWS):
            left_rows = left[batch]
            start, end = np.searchsorted(
                x[right], [x[left_rows[0]] - radius, x[left_rows[-1]] + radius]
            )
            right_rows = right[batch.start if is_self_join else start : end]
            is_candidate = self._in_budget(tile, left_rows, right_rows, block)
            is_candidate = np.triu(is_candidate, 1) if is_self_join else is_candidate
            yield self._owned(tile, left_rows, right_rows, is_candidate, block, cell)

    def _owned(
        self,
        tile: Tile,
        left: np.ndarray,
        right: np.ndarray,
        is_candidate: np.ndarray,
        *cell_key: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates assigned to this block and cell that meet the cosine threshold.

        A pair is assigned to the first block in which it is a candidate, and within that block to
        the cell containing its midpoint. This deduplicates candidates across blocks without
        materializing them.
        """
        block, cell = cell_key
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        is_candidate = is_candidate[left_mask][:, right_mask]
        for prev_block in range(block):
            is_candidate &= ~self._in_budget(tile, left, right, prev_block)
        x, y = tile.vectors[left], tile.vectors[right]
        i, j = np.nonzero(
            is_candidate & (x @ y.T / np.outer(_norms(x), _norms(y)) >= self.threshold)
        )
        left = left[i]
        right = right[j]
        cells = np.zeros_like(i)
        for axis, bin_edges in enumerate(self._borders):
            midpoint = (
                tile.blocks[left, block, axis] + tile.blocks[right, block, axis]
            ) / 2
            cells = cells * (len(bin_edges) - 1) + _bin_index(bin_edges, midpoint)
        return left[cells == cell], right[cells == cell]

    def _in_budget(
        self, tile: Tile, left: np.ndarray, right: np.ndarray, block: int
    ) -> np.ndarray:
        x = tile.blocks[left, block]
        y = tile.blocks[right, block]
        return 2 * x @ y.T - (y * y).sum(axis=1) >= (x * x).sum(axis=1)[:, None] - int(
            self.budget
        )

    def _cut_axes(self, n_cells: int) -> list[np.ndarray]:
        """Return quantile bin edges per axis. Bins narrower than the radius only replicate rows."""
        distribution = NormalDist(0, _QUANTIZATION_SCALE / math.sqrt(self.padded_dims))
        max_bins = max(2, int(2 * distribution.stdev / math.sqrt(self.budget)))
        edges_by_axis = []
        for remaining_axes in range(self.block_dims, 0, -1):
            n_bins = min(math.ceil(n_cells ** (1 / remaining_axes) - 1e-9), max_bins)
            if n_bins > 1:
                inner_edges = [
                    round(distribution.inv_cdf(i / n_bins)) for i in range(1, n_bins)
                ]
                edges_by_axis.append(np.array([-np.inf, *inner_edges, np.inf]))
                n_cells = math.ceil(n_cells / n_bins)
        return edges_by_axis


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node of a small in-memory graph with the smallest node in its component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _bin_index(bin_edges: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.searchsorted(bin_edges, x, side="right") - 1


def _hadamard_transform(rows: np.ndarray) -> np.ndarray:
    n_dims = rows.shape[1]
    for _ in range(n_dims.bit_length() - 1):
        even, odd = rows[:, ::2], rows[:, 1::2]
        rows = np.hstack([even + odd, even - odd])
    return rows / math.sqrt(n_dims)
