"""Gradient-boosted oblivious trees (decision tables), evaluated as a single SQL expression.

Each tree uses the same split at every node of a level, so the split outcomes form the bits of the
leaf index. The whole model is then a literal array, and the query plan does not grow with it.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, from_json, lit

from evenkeel.llm.spans import let

_TREES_SCHEMA = (
    "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>"
)

_LEARNING_RATE = 0.4
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """Oblivious tree: bit d of the leaf index is set if feature ``features[d]`` > ``cuts[d]``."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]


def fit_trees(
    features: np.ndarray,
    n_positive: np.ndarray,
    n_rows: np.ndarray,
    n_trees: int,
    depth: int,
) -> list[Tree]:
    """Fit trees by Newton boosting of the logistic loss on distinct integer rows with counts."""
    splits = np.array(
        [(f, cut) for f, values in enumerate(features.T) for cut in np.unique(values)]
    )
    split_masks = (features[:, splits[:, 0]] > splits[:, 1]).astype(np.float64)
    margins, trees = np.zeros(len(features)), []
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-margins))
        grad_hess = np.array(
            [n_positive - n_rows * probs, n_rows * probs * (1 - probs)]
        )
        leaf_ids, best_splits = np.zeros(len(features), np.int64), []
        for level in range(depth):
            leaf_stats = grad_hess[:, None, :] * (
                np.unique(leaf_ids)[:, None] == leaf_ids
            )
            right_sums = leaf_stats @ split_masks
            gains = _gain(right_sums) + _gain(
                leaf_stats.sum(axis=2, keepdims=True) - right_sums
            )
            best_splits.append(gains.round(9).argmax())
            leaf_ids += split_masks[:, best_splits[-1]].astype(np.int64) << level
        gradient, hessian = (
            np.bincount(leaf_ids, weights, 2**depth) for weights in grad_hess
        )
        leaf_values = (_LEARNING_RATE * gradient / (hessian + _LEAF_L2_PENALTY)).round(
            4
        )
        margins += leaf_values[leaf_ids]
        trees.append(Tree(*splits[best_splits].T.tolist(), leaf_values.tolist()))
    return trees


def probability(features: Column, trees: list[Tree]) -> Column:
    """Return the ensemble's predicted probability for a feature array."""
    depth = len(trees[0].features)
    ensemble = from_json(lit(json.dumps(list(map(asdict, trees)))), _TREES_SCHEMA)

    def compute_margin(row: Column) -> Column:
        def add_tree(acc: Column, tree: Column) -> Column:
            bits = (
                (row[tree.features[d]] > tree.cuts[d]).cast("int") * 2**d
                for d in range(depth)
            )
            return acc + tree.leaves[sum(bits)]

        return aggregate(ensemble, lit(0.0), add_tree)

    return 1 / (1 + exp(-let(features, compute_margin)))


def _gain(sums: np.ndarray) -> np.ndarray:
    gradient, hessian = sums
    return (gradient**2 / (hessian + _LEAF_L2_PENALTY)).sum(axis=0)
