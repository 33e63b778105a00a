"""Executor-side isolation forest training and scoring on Arrow batches.

Follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). Tree construction and traversal are vectorised across
the forest, one level at a time, so Python never loops over rows, nodes or trees. The module imports nothing
from the library because it is pickled by value for the executors.
"""

import math
import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

EULER_GAMMA = 0.5772156649
LEAF = -1

# A feature with a training standard deviation below this is treated as constant: centred but not scaled.
CONSTANT_DEVIATION = 1e-9

# Indices of the two features that also have a z-score baseline.
_PRICE, _VOLUME = 0, 1

# Rows scored per block, small enough that their node indices across all trees stay in the CPU cache.
_BLOCK_ROWS = 256


class Forest(NamedTuple):
    """Flattened node arrays for all trees. ``bounds`` holds tree offsets; child indices are relative to their root."""

    bounds: np.ndarray
    feature_index: np.ndarray
    split_value: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    node_size: np.ndarray


_NODE_FIELDS = Forest._fields[1:]

# The serialized model layout that scoring tasks receive: one SQL expression per numeric array, in order.
MODEL_PARTS = (
    "feature_mean",
    "feature_scale",
    "array(sample_size)",
    "transform(trees, tree -> size(tree.node_size))",
    *[f"flatten(trees.{name})" for name in _NODE_FIELDS],
)


def fit_symbol_model(
    rows: pa.Table, n_trees: int, max_samples: int, contamination: float, seed: int
) -> pa.Table:
    """Fit one symbol's baseline, scaler, forest and threshold. The training rows may be in any order."""
    rows = rows.sort_by("row_no")
    samples = _to_feature_matrix(rows["features"].combine_chunks())
    # Shift by the first row so that a constant feature gets an exact mean and a standard deviation of exactly 0.
    shifted = samples - samples[0]
    mean = samples[0] + shifted.mean(0)
    population_std = shifted.std(0)
    sample_std = shifted.std(0, ddof=1)
    scale = np.where(population_std < CONSTANT_DEVIATION, 1.0, population_std)
    scaled = (samples - mean) / scale

    sample_size = min(max_samples, len(samples))
    rng = np.random.default_rng([seed, zlib.crc32(rows["symbol"][0].as_py().encode())])
    forest = grow_forest(scaled, n_trees, sample_size, rng)
    scores = ForestScorer(forest, sample_size).score(scaled)
    # Round so that floating-point error cannot push the threshold past the score at an integer rank.
    quantile_rank = round(contamination * (len(scores) - 1), 9)
    threshold = np.interp(quantile_rank, np.arange(len(scores)), np.sort(scores))
    return pa.table(
        {
            "symbol": rows["symbol"][-1:],
            "n_train": pa.array([len(samples)], pa.int32()),
            "contamination": [contamination],
            "price_mean": [mean[_PRICE]],
            "price_std": [sample_std[_PRICE]],
            "volume_mean": [mean[_VOLUME]],
            "volume_std": [sample_std[_VOLUME]],
            "feature_mean": [mean],
            "feature_scale": [scale],
            "sample_size": pa.array([sample_size], pa.int32()),
            "threshold": [threshold],
            "trees": pa.ListArray.from_arrays([0, n_trees], _serialize_forest(forest)),
            "flagged_rows": pa.array(
                [np.count_nonzero(scores < threshold)], pa.int32()
            ),
            "last_trade_ts": rows["trade_ts"][-1:].cast(pa.timestamp("us", "UTC")),
            "last_trade_id": rows["trade_id"][-1:],
        }
    )


def score_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Score a partition of (symbol hash, model, features). Each symbol's model must immediately precede its trades.

    A model consists of the arrays in ``MODEL_PARTS`` and arrives in its own row, which gets a null score. The model
    column is empty on all other rows. Only one model is held in memory at a time.
    """
    current_symbol = None
    for symbol_hashes, models, features in batches:
        symbols = symbol_hashes.to_numpy()
        samples = _to_feature_matrix(features)
        scores = np.zeros(len(models))
        is_model = models.value_lengths().to_numpy() > 0
        for start, end in pairwise(
            np.unique([0, *np.flatnonzero(is_model), len(models)])
        ):
            if is_model[start]:
                current_symbol, (mean, scale, scorer) = symbols[
                    start
                ], _deserialize_model(models[start])
                start += 1
            if start < end:
                if (symbols[start:end] != current_symbol).any():
                    raise RuntimeError(
                        "A trade reached its task without the model of its symbol just before it."
                    )
                scores[start:end] = scorer.score((samples[start:end] - mean) / scale)
        yield pa.array(scores, mask=is_model)


def grow_forest(
    samples: np.ndarray, n_trees: int, sample_size: int, rng: np.random.Generator
) -> Forest:
    """Grow each tree on its own subsample, splitting a random non-constant feature uniformly in the node's range."""
    max_depth = math.ceil(math.log2(sample_size))
    # Row indices for the current level, grouped by node.
    row_indices = rng.permuted(np.tile(np.arange(len(samples)), (n_trees, 1)), axis=1)[
        :, :sample_size
    ].ravel()
    tree_ids = np.arange(n_trees)
    size = np.full(n_trees, sample_size)
    levels = []
    for _ in range(max_depth):
        feature, split = _choose_splits(samples, row_indices, size, rng)
        levels.append((tree_ids, feature, split, size))
        is_internal = feature != LEAF
        row_indices = row_indices[np.repeat(is_internal, size)]
        parent = np.repeat(np.arange(np.count_nonzero(is_internal)), size[is_internal])
        child = 2 * parent + (
            samples[row_indices, feature[is_internal][parent]]
            > split[is_internal][parent]
        )
        row_indices = row_indices[np.argsort(child, kind="stable")]
        tree_ids = np.repeat(tree_ids[is_internal], 2)
        size = np.bincount(child)
    levels.append(
        (tree_ids, np.full(len(tree_ids), LEAF), np.zeros(len(tree_ids)), size)
    )
    return _assemble_forest(*map(np.concatenate, zip(*levels)), n_trees)


def _choose_splits(
    samples: np.ndarray,
    row_indices: np.ndarray,
    size: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, try the features in random order and split on the first non-constant one, if any."""
    feature = np.full(len(size), LEAF)
    split = np.zeros(len(size))
    needs_split = size > 1
    for candidate in rng.random((len(size), samples.shape[1])).argsort(axis=1).T:
        nodes = np.flatnonzero(needs_split)
        if not len(nodes):
            break
        values = samples[
            row_indices[np.repeat(needs_split, size)],
            np.repeat(candidate[nodes], size[nodes]),
        ]
        offsets = np.cumsum(size[nodes]) - size[nodes]
        low = np.minimum.reduceat(values, offsets)
        high = np.maximum.reduceat(values, offsets)
        is_splittable = low < high
        nodes = nodes[is_splittable]
        low = low[is_splittable]
        high = high[is_splittable]
        feature[nodes], needs_split[nodes] = candidate[nodes], False
        split[nodes] = np.minimum(rng.uniform(low, high), np.nextafter(high, low))
    return feature, split


def _assemble_forest(
    tree_ids: np.ndarray,
    feature: np.ndarray,
    split: np.ndarray,
    size: np.ndarray,
    n_trees: int,
) -> Forest:
    """Group nodes by tree. The input is in level order, where the k-th internal node has the k-th pair of children."""
    sort_indices = np.argsort(tree_ids, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(tree_ids))])
    index_in_tree = np.argsort(sort_indices) - bounds[tree_ids]
    left, right = np.full((2, len(tree_ids)), LEAF)
    left[feature != LEAF], right[feature != LEAF] = (
        index_in_tree[n_trees::2],
        index_in_tree[n_trees + 1 :: 2],
    )
    feature, left, right, size = (
        values[sort_indices].astype(np.int32) for values in (feature, left, right, size)
    )
    return Forest(
        bounds.astype(np.int32), feature, split[sort_indices], left, right, size
    )


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``size`` rows."""
    clipped_size = np.maximum(size, 3)
    return np.where(
        size > 2,
        2 * (np.log(clipped_size - 1) + EULER_GAMMA)
        - 2 * (clipped_size - 1) / clipped_size,
        size == 2,
    )


class ForestScorer:
    """Vectorised forest scorer. Leaves point to themselves, so all rows take the same number of traversal steps."""

    def __init__(self, forest: Forest, sample_size: int):
        is_leaf = forest.left_child == LEAF
        self._roots = forest.bounds[:-1].astype(np.intp)
        root_offsets = np.repeat(self._roots, np.diff(forest.bounds))
        children = np.column_stack(
            [forest.left_child + root_offsets, forest.right_child + root_offsets]
        )
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]

        depth, self._steps = np.zeros(len(is_leaf)), 0
        level = self._roots
        while len(level := children[level[~is_leaf[level]]].ravel()):
            self._steps += 1
            depth[level] = self._steps

        self._children = children.ravel()
        self._feature = np.where(is_leaf, 0, forest.feature_index).astype(np.intp)
        self._split = forest.split_value
        self._path_length = depth + average_path_length(forest.node_size)
        self._usual_length = average_path_length(sample_size)

    def score(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [-1, 0); lower is more anomalous."""
        blocks = (
            samples[start : start + _BLOCK_ROWS]
            for start in range(0, len(samples), _BLOCK_ROWS)
        )
        return -np.exp2(
            -np.concatenate([self._mean_path_length(block) for block in blocks])
            / self._usual_length
        )

    def _mean_path_length(self, samples: np.ndarray) -> np.ndarray:
        values = samples.ravel()
        row_offsets = np.repeat(
            np.arange(0, samples.size, samples.shape[1]), len(self._roots)
        )
        node = np.tile(self._roots, len(samples))
        for _ in range(self._steps):
            goes_right = values.take(
                row_offsets + self._feature.take(node)
            ) > self._split.take(node)
            node = self._children.take(node + node + goes_right)
        return self._path_length.take(node).reshape(len(samples), -1).mean(axis=1)


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _serialize_forest(forest: Forest) -> pa.StructArray:
    node_arrays = [
        pa.ListArray.from_arrays(forest.bounds, getattr(forest, name))
        for name in _NODE_FIELDS
    ]
    return pa.StructArray.from_arrays(node_arrays, _NODE_FIELDS)


def _deserialize_model(
    model: pa.ListScalar,
) -> tuple[np.ndarray, np.ndarray, ForestScorer]:
    mean, scale, (sample_size,), tree_sizes, *node_arrays = (
        part.values.to_numpy() for part in model
    )
    feature, split, left, right, size = node_arrays
    bounds = np.cumsum([0, *tree_sizes], dtype=np.intp)
    forest = Forest(
        bounds,
        feature.astype(np.intp),
        split,
        left.astype(np.intp),
        right.astype(np.intp),
        size,
    )
    return mean, scale, ForestScorer(forest, sample_size)
