"""Executor-side steps of `room_forests`, each processing one block or a few histograms.

A room's model is a single-row table. `cuts` holds the bin edges for each of its `features`.
`levels` holds four values per level, tree and node: the split feature, the threshold bin (the last
bin routed left), and the mean label of the left and right children.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_SCHEMA = "room_id bigint, features array<string>, cuts array<array<double>>, levels array<array<double>>"
HISTOGRAM_SCHEMA = "room_id bigint, block bigint, tree bigint, sums binary"
SPLIT_SCHEMA = "room_id bigint, tree bigint, nodes array<double>"

_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(18)])


class _BootstrapSample(NamedTuple):
    """The rows sampled for one tree, weighted by the number of times each was drawn."""

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class TreeBuilder:
    """Builds trees from rows containing the features, the label and a random `_draw` column."""

    features: tuple[str, ...]
    label: str
    trees: int
    max_depth: int
    max_bins: int

    def block_histograms(self, rows: pa.Table, model: pa.Table) -> pa.Table:
        """Compute one block's partial histograms for the next level of each tree."""
        levels = _unpack_levels(model)
        sums = [
            self._histogram(
                sample, _assign_leaves(sample.bins, levels, tree), len(levels)
            ).tobytes()
            for tree, sample in enumerate(self._samples(rows, model))
        ]
        key_columns = model.select(["_room", "_copy"]).take([0] * self.trees).columns
        return pa.table(
            [*key_columns, range(self.trees), sums],
            ["room_id", "block", "tree", "sums"],
        )

    def tree_splits(self, histograms: pa.Table) -> pa.Table:
        """Compute the splits for a tree's next level from its histograms across all blocks."""
        sums = _sum_histograms(histograms).reshape(
            2, -1, len(self.features), self.max_bins
        )
        nodes = pa.array([_find_best_splits(sums).ravel()])
        return histograms.select(["room_id", "tree"])[:1].append_column("nodes", nodes)

    def _samples(self, rows: pa.Table, model: pa.Table) -> Iterator[_BootstrapSample]:
        """Yield the bootstrap sample for each tree.

        Each row's Poisson weights are derived from its `_draw` value, so they are deterministic
        across passes and task retries, regardless of how the room is partitioned into blocks.
        """
        rows = rows.sort_by("_draw")
        bins = _bin_features(rows, model)
        labels = rows[self.label].to_numpy()
        row_seeds = rows["_draw"].to_numpy()
        for tree in range(self.trees):
            weights = np.searchsorted(
                _POISSON_CDF, pd.util.hash_array(row_seeds + tree) / 2.0**64
            )
            in_bag = np.flatnonzero(weights)
            yield _BootstrapSample(
                bins.take(in_bag, axis=1), labels[in_bag], weights[in_bag].astype(float)
            )

    def _histogram(
        self, sample: _BootstrapSample, nodes: np.ndarray, depth: int
    ) -> np.ndarray:
        """Sum the weights and the weighted labels by node, feature and bin."""
        flat_bins = sample.bins + nodes * self.max_bins
        size = 2**depth * self.max_bins
        stats = (sample.weights, sample.weights * sample.labels)
        sums = [
            [np.bincount(indices, stat, size) for indices in flat_bins]
            for stat in stats
        ]
        return (
            np.array(sums, float)
            .reshape(2, len(flat_bins), -1, self.max_bins)
            .swapaxes(1, 2)
        )


def added(histograms: pa.Table) -> pa.Table:
    """Merge a tree's partial histograms by summing them."""
    total = pa.array([_sum_histograms(histograms).tobytes()])
    return histograms.drop_columns("sums")[:1].append_column("sums", total)


def with_estimates(rows: pa.Table, model: pa.Table) -> pa.Table:
    """Add `estimate`, the mean prediction across trees, or null if there is no model."""
    if not len(model):
        return rows.append_column("estimate", pa.nulls(len(rows), pa.float64()))
    bins = _bin_features(rows, model)
    levels = _unpack_levels(model)
    # Skip trees with an empty bootstrap sample, which can occur in rooms with very few rows.
    valid_trees = np.flatnonzero(~np.isnan(levels[0][:, 0, 2]))
    total = sum(
        levels[-1][tree, :, 2:].ravel()[_assign_leaves(bins, levels, tree)]
        for tree in valid_trees
    )
    return rows.append_column("estimate", pa.array(total / len(valid_trees)))


def _find_best_splits(sums: np.ndarray) -> np.ndarray:
    """Find each node's split that most reduces squared error. If none does, route all rows left."""
    _, num_nodes, _, max_bins = sums.shape
    left = sums.cumsum(axis=-1)
    right = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        means = left[1] / left[0], right[1] / right[0]
        gain = np.fmax(left[0] * right[0] * (means[0] - means[1]) ** 2, 0).reshape(
            num_nodes, -1
        )
    best_split = np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), max_bins - 1)
    feature, threshold_bin = np.divmod(best_split, max_bins)
    child_means = [mean[np.arange(num_nodes), feature, threshold_bin] for mean in means]
    return np.column_stack([feature, threshold_bin, *child_means])


def _sum_histograms(histograms: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(histogram.as_buffer())
        for histogram in histograms.sort_by("block")["sums"]
    )


def _bin_features(rows: pa.Table, model: pa.Table) -> np.ndarray:
    """Return the bin index for each feature and row, treating missing values as 0."""
    feature_edges = zip(
        model["features"][0].as_py(), model["cuts"][0].as_py(), strict=True
    )
    bins = [
        np.searchsorted(edges, np.nan_to_num(rows[name].to_numpy()))
        for name, edges in feature_edges
    ]
    return np.array(bins)


def _unpack_levels(model: pa.Table) -> list[np.ndarray]:
    flat_levels = [level.values.to_numpy() for level in model["levels"][0]]
    return [values.reshape(-1, 2**depth, 4) for depth, values in enumerate(flat_levels)]


def _route_to_children(
    nodes: np.ndarray, bins: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    feature, threshold_bin = splits[:, :2].astype(np.intp).T
    row_bin = bins.take((feature * len(nodes)).take(nodes) + np.arange(len(nodes)))
    return 2 * nodes + (row_bin > threshold_bin.take(nodes))


def _assign_leaves(bins: np.ndarray, levels: list[np.ndarray], tree: int) -> np.ndarray:
    nodes = np.zeros(bins.shape[1], np.intp)
    for level in levels:
        nodes = _route_to_children(nodes, bins, level[tree])
    return nodes
