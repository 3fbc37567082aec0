"""Near-duplicate embedding detection using a subspace pigeonhole join with no false negatives.

Each block of the rotated vectors is range-joined on a grid whose resolution scales with the number
of vectors in the label. Oversized cells are split into tiles, and each tile pair is one unit of
work. Candidates are verified within the task, and each tile emits one row per linked vector, so
pairs are never materialized, even for a very large group of near duplicates.
"""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from evenkeel.llm.arrays import batch_slices
from evenkeel.llm.groups import assign_duplicate_groups
from evenkeel.llm.subspaces import Subspaces, local_connected_components
from evenkeel.llm.workers import ship_package
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import materialize
from evenkeel.plans.sizing import get_shuffle_partitions

MIN_COSINE = 0.98
BLOCK_DIMS = 8
TILE_ROWS = 1024

_VECTOR_SPACE_KEYS = ["label", "n_dims"]
_CELL_KEYS = [*_VECTOR_SPACE_KEYS, "block", "cell"]

# A vector is assigned to several cells, so a grid needs more cells than its label has tiles.
_CELLS_PER_TILE = 3
_MAX_TILE_GROWTH = 16

_SubspacesFactory = Callable[[int, int], Subspaces]


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_dims: int = BLOCK_DIMS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two rows are linked if they have the same ``label`` and dimension and the double-precision
    cosine similarity of their ``embedding`` is at least ``min_cosine``. A row is never linked if
    its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    ``component_id`` is the minimum id in the connected component, and that row is ``kept``.
    Identical rows are duplicates of each other. Rows with a null id are linked as usual but never
    kept. Extra columns are ignored, and empty input produces empty output.

    ``block_dims`` (a power of two) and ``tile_rows`` affect performance, not the result. A task
    holds two tiles, which grow to at most 16 times ``tile_rows`` for the largest labels.
    """
    if not -1 <= min_cosine <= 1 or block_dims.bit_count() != 1:
        raise ValueError(
            "min_cosine must be from -1 to 1, and block_dims a power of two"
        )
    ship_package(embeddings.sparkSession.sparkContext)
    vector = col("embedding")
    digest = struct(*(xxhash64(lit(seed), "label", vector) for seed in range(2)))
    hashed = embeddings.select(
        "vec_id", "label", vector, when(_is_comparable(vector), digest).alias("digest")
    )
    distinct_vectors = materialize(
        hashed.filter(_is_comparable(vector))
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("n_copies"))
        .withColumns({"node": monotonically_increasing_id(), "n_dims": size(vector)})
    )
    make_subspaces = functools.partial(
        Subspaces, block_dims=block_dims, threshold=min_cosine
    )
    edges = materialize(
        _find_neighbours(
            _assign_tile_pairs(distinct_vectors, make_subspaces, tile_rows),
            make_subspaces,
        )
    )
    neighbour_counts = edges.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    nodes = distinct_vectors.select("node", "digest", "first_id", "n_copies").join(
        neighbour_counts, "node", "left"
    )
    ids = materialize(hashed.select("vec_id", "digest"))
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        ids, assign_duplicate_groups(nodes, edges), "digest", "left"
    ).select(
        "vec_id",
        (zeroifnull("n_near") + zeroifnull(col("n_copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _is_comparable(vector: Column) -> Column:
    # Spark orders NaN above infinity.
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    is_valid = (max_abs > 0) & (max_abs < float("inf")) & ~exists(vector, isnull)
    return col("label").isNotNull() & is_valid


def _assign_tile_pairs(
    vectors: DataFrame, make_subspaces: _SubspacesFactory, tile_rows: int
) -> DataFrame:
    """Replicate each vector once per tile of every cell that it is assigned to."""
    # Larger tiles reduce replication, which matters more as a label grows.
    tile_scale = least(ceil(sqrt(count("*") / tile_rows) / 8), lit(_MAX_TILE_GROWTH))
    grid_sizes = vectors.groupBy(_VECTOR_SPACE_KEYS).agg(
        (tile_scale * tile_rows).alias("tile_rows"),
        ceil(count("*") * _CELLS_PER_TILE / (tile_scale * tile_rows)).alias("n_cells"),
    )
    with_sizes = lookup_join(vectors, materialize(grid_sizes), _VECTOR_SPACE_KEYS)
    with_cells = materialize(
        with_sizes.drop("digest", "first_id").withColumn(
            "cells", _assign_cells(make_subspaces)
        )
    )
    cell_members = with_cells.select("*", inline("cells")).drop("cells")
    n_tiles = ceil(count("*") / F.max("tile_rows")).alias("n_tiles")
    skewed_cells = materialize(
        cell_members.groupBy(_CELL_KEYS).agg(n_tiles).filter("n_tiles > 1")
    )
    n_tiles = coalesce("n_tiles", lit(1))
    return (
        lookup_join(cell_members, skewed_cells, _CELL_KEYS, "left")
        .withColumn("tile", pmod(xxhash64("node"), n_tiles))
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .drop("other", "n_tiles", "tile_rows")
    )


def _assign_cells(make_subspaces: _SubspacesFactory) -> Column:
    """Return an array column of each vector's ``(block, cell)`` assignments."""

    @arrow_udf("array<struct<block: long, cell: long>>")
    def compute_cells(vectors: pa.Array, n_cells: pa.Array) -> pa.Array:
        grids = np.column_stack([vectors.value_lengths(), n_cells])
        chunks = []
        for grid in np.unique(grids, axis=0):
            grid_rows = np.flatnonzero((grids == grid).all(axis=1))
            subspaces = make_subspaces(*grid.tolist())
            for batch in batch_slices(len(grid_rows), TILE_ROWS):
                tile = subspaces.tile(_to_matrix(vectors.take(grid_rows[batch])))
                for block, rows, cells in subspaces.cells(tile):
                    chunks.append(
                        [grid_rows[batch][rows], np.full(len(rows), block), cells]
                    )
        assignments = np.hstack(chunks)
        rows, blocks, cells = assignments[:, np.argsort(assignments[0])]
        structs = pa.StructArray.from_arrays([blocks, cells], ["block", "cell"])
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(vectors) + 1)), structs
        )

    return compute_cells("embedding", "n_cells")


def _find_neighbours(
    tiled_vectors: DataFrame, make_subspaces: _SubspacesFactory
) -> DataFrame:
    """Return one row per tile pair and linked ``node``.

    ``n_near`` counts the node's near-duplicate rows, and ``neighbour`` is a node in its component.
    """

    def search_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        first_row = table.slice(0, 1).to_pylist()[0]
        subspaces = make_subspaces(first_row["n_dims"], first_row["n_cells"])
        tile = subspaces.tile(_to_matrix(table["embedding"].combine_chunks()))
        nodes, n_copies, tile_ids = (
            table[name].to_numpy() for name in ("node", "n_copies", "tile")
        )
        low_rows = np.flatnonzero(tile_ids == first_row["low"])
        high_rows = np.flatnonzero(tile_ids == first_row["high"])
        right_rows = None if first_row["low"] == first_row["high"] else high_rows
        n_near = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for i, j in subspaces.links(
            tile, low_rows, right_rows, first_row["block"], first_row["cell"]
        ):
            np.add.at(n_near, np.concatenate([i, j]), n_copies[np.concatenate([j, i])])
            roots = local_connected_components(roots[i], roots[j], len(nodes))[roots]
        result = pa.table({"node": nodes, "n_near": n_near, "neighbour": nodes[roots]})
        return result.filter(n_near > 0)

    pair_keys = [*_CELL_KEYS, "low", "high"]
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    repartitioned = tiled_vectors.repartition(
        get_shuffle_partitions(tiled_vectors.sparkSession), *pair_keys
    )
    return repartitioned.groupBy(pair_keys).applyInArrow(
        search_tile_pair, "node long, n_near long, neighbour long"
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
