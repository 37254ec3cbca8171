"""Array-backed tree ensembles and inference on Arrow batches within a task."""

import sys
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value with task closures, so executors only need NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_SPLIT = -1
# Trees are traversed in batches of up to this many cells (trees x members x leaves).
_TRAVERSAL_BATCH_CELLS = 1_000_000


def sort_key(feature: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Encode pairs as complex numbers, which NumPy sorts and searches by feature, then value."""
    return feature + 1j * value


def nodes_at_level(level: int) -> slice:
    """Return the slice of node indices at the given tree depth."""
    return slice(2**level - 1, 2 ** (level + 1) - 1)


class SparseEntries(NamedTuple):
    """A batch of sparse feature vectors in coordinate (COO) format."""

    members: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def from_maps(cls, maps: pa.MapArray) -> Self:
        """Extract the entries of a ``map<int, double>`` column."""
        offsets = maps.offsets.to_numpy()
        entries = slice(offsets[0], offsets[-1])
        rows = np.repeat(np.arange(len(maps)), np.diff(offsets))
        return cls(
            len(maps),
            rows,
            maps.keys.to_numpy()[entries],
            maps.items.to_numpy()[entries],
        )


class SplitDecisions:
    """The precomputed branch that each member of a batch takes at each of the given splits.

    Trees reuse the same few splits, so each is evaluated once and trees are traversed with cheap
    mask operations. Missing entries go left. This is equivalent to treating them as 0, provided
    that features that can be negative are present for every member.
    """

    def __init__(self, cells: SparseEntries, splits: Sequence[np.ndarray]):
        self.members = cells.members
        self._splits = np.unique(
            np.concatenate([np.empty(0, complex), *map(np.ravel, splits)])
        )
        features, starts = np.unique(
            self._splits.real.astype(np.intp), return_index=True
        )
        # Features that no split uses sort last. The smallest dtype lets NumPy use radix sort.
        max_feature = max(cells.feature.max(initial=0), features.max(initial=0))
        group_lookup = np.full(
            max_feature + 2, len(features), np.min_scalar_type(len(features))
        )
        group_lookup[features] = np.arange(len(features))
        group_ids = group_lookup.take(cells.feature)
        ends = np.bincount(group_ids, minlength=len(features) + 1).cumsum()
        groups = np.split(group_ids.argsort(kind="stable"), ends)[: len(features)]

        self._goes_right = np.empty((len(self._splits), self.members), bool)
        thresholds = self._splits.imag[:, None]
        for indices, (start, end) in zip(
            groups, pairwise([*starts, len(thresholds)]), strict=True
        ):
            values = np.full(self.members, -np.inf)
            values[cells.row.take(indices)] = cells.value.take(indices)
            np.greater(values, thresholds[start:end], out=self._goes_right[start:end])

    def leaves(self, splits: np.ndarray) -> np.ndarray:
        """Return each member's leaf index, left to right, given the splits of a tree's top levels.

        If ``splits`` has one row per tree, all trees are traversed at once.
        """
        return self.named_leaves(splits, np.arange(splits.shape[-1] + 1)).astype(
            np.intp
        )

    def named_leaves(self, splits: np.ndarray, leaf_ids: np.ndarray) -> np.ndarray:
        """Like ``leaves``, but return the given non-negative leaf IDs in their smallest dtype."""
        indices = np.searchsorted(self._splits, splits)
        num_nodes = splits.shape[-1]
        # Working bottom-up, compute the leaf each member would reach from each node of a level.
        leaf = leaf_ids.astype(np.min_scalar_type(leaf_ids.max()))[:, None]
        for level in reversed(range(num_nodes.bit_length())):
            left = leaf[..., ::2, :]
            right = leaf[..., 1::2, :]
            right -= left
            leaf = self._goes_right.take(
                indices[..., nodes_at_level(level)], axis=0
            ).view(np.uint8)
            leaf = leaf.astype(left.dtype, copy=False)
            leaf *= right
            leaf += left
        return np.broadcast_to(leaf[..., 0, :], (*splits.shape[:-1], self.members))


class Forest(NamedTuple):
    """Complete binary trees, one per row, in which node ``i`` has children ``2i+1`` and ``2i+2``.

    ``feature``, ``threshold`` and ``gain`` describe the splits: a member goes right if their value
    exceeds the threshold, and always left at ``NO_SPLIT``. ``value`` is each leaf's contribution to
    the log-odds, and ``cover`` is the sum of the Hessians of its training rows.
    """

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def blank(cls, trees: int, depth: int) -> Self:
        """Create a forest with no splits and all leaf values set to zero."""
        splits = (trees, 2**depth - 1)
        leaves = (trees, 2**depth)
        feature = np.full(splits, NO_SPLIT, np.int32)
        return cls(
            feature,
            np.zeros(splits),
            np.zeros(splits),
            np.zeros(leaves),
            np.zeros(leaves),
        )

    @property
    def size(self) -> int:
        """The number of trees."""
        return len(self.feature)

    @property
    def splits(self) -> np.ndarray:
        """Each node's feature and threshold, encoded with ``sort_key``."""
        return sort_key(self.feature, self.threshold)

    def trees(self, start: int, stop: int) -> Self:
        """Return a forest of the trees in the range ``[start, stop)``."""
        return type(self)(*[array[start:stop] for array in self])

    def margins(self, decisions: SplitDecisions) -> np.ndarray:
        """Return each member's sum of leaf values across all trees, in log-odds."""
        total = np.zeros(decisions.members)
        splits = self.splits
        leaf_ids = np.arange(self.value.shape[1])
        batch_size = max(
            _TRAVERSAL_BATCH_CELLS // max(decisions.members * len(leaf_ids), 1), 1
        )
        for start in range(0, self.size, batch_size):
            batch_leaves = decisions.named_leaves(
                splits[start : start + batch_size], leaf_ids
            )
            for tree, leaves in enumerate(batch_leaves, start):
                total += self.value[tree].take(leaves, mode="clip")
        return total

    def contributions(self, cells: SparseEntries) -> tuple[np.ndarray, np.ndarray]:
        """Return the split features and a members-by-features matrix of margin contributions.

        At each split on the decision path, the change in expected leaf value is attributed to the
        split feature. A member's contributions sum to their margin minus the average margin.
        """
        decisions = SplitDecisions(cells, [self.splits])
        expected = self._expected_values()
        features = np.unique(self.feature)
        feature_indices = np.searchsorted(features, self.feature)
        row_offsets = np.arange(cells.members) * len(features)
        contribs = np.zeros((cells.members, len(features)))
        for tree, splits in enumerate(self.splits):
            # Compute the path to the root once per leaf, then look it up for each member.
            leaf = decisions.leaves(splits)
            node = np.arange(len(splits) + 1) + len(splits)
            for _ in range(len(splits).bit_length()):
                parent = (node - 1) // 2
                delta = expected[tree, node] - expected[tree, parent]
                flat_indices = row_offsets + feature_indices[tree, parent].take(leaf)
                np.add.at(contribs.ravel(), flat_indices, delta.take(leaf))
                node = parent
        return features, contribs

    def _expected_values(self) -> np.ndarray:
        """Return the cover-weighted mean leaf value of every node's subtree."""
        levels, cover = [self.value], self.cover
        while cover.shape[1] > 1:
            left = levels[0][:, ::2]
            right = levels[0][:, 1::2]
            right_cover = cover[:, 1::2]
            cover = cover[:, ::2] + right_cover
            levels.insert(
                0, left + (right - left) * right_cover / np.where(cover > 0, cover, 1)
            )
        return np.hstack(levels)


class Booster(NamedTuple):
    """A fitted classifier, consisting of a log-odds intercept and an ensemble of boosted trees."""

    intercept: float
    forest: Forest

    def probabilities(self, cells: SparseEntries) -> np.ndarray:
        """Predict each member's probability of the positive class."""
        decisions = SplitDecisions(cells, [self.forest.splits])
        return sigmoid(self.intercept + self.forest.margins(decisions))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margin / 2)
