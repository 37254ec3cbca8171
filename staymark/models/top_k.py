"""Count the churners among a fold's k highest-risk members exactly, without holding k rows in memory.

Members are ranked by descending margin, then by ID. Each pass counts the remaining candidates in
equal-width bins of margin or, once all margins are tied, of ID. Bins before the k-th member are in
the top k, and the search narrows to the bin containing that member. Any fold takes only a few passes.
"""

import sys
from typing import NamedTuple, Self

import numpy as np
from pyspark import cloudpickle

# Serialize this module with task closures, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Leaf values, and therefore margins, are integer multiples of 1 / MARGIN_GRID.
MARGIN_GRID = 2**32
BINS = 128
_INT64_MAX = np.iinfo(np.int64).max


class TopKSearch(NamedTuple):
    """Search state: the unfilled top-k slots, churners found so far, and the candidates' key bounds."""

    open_places: int
    hits: int
    low: list[int]
    high: list[int]

    @classmethod
    def start(cls, k: int, leaf_values: np.ndarray) -> Self:
        """Start a search over all members, deriving margin bounds from the trees' leaf values."""
        leaf_keys = np.rint(-leaf_values * MARGIN_GRID).astype(np.int64)
        return cls(
            k,
            0,
            [int(leaf_keys.min(1).sum()), ~_INT64_MAX],
            [int(leaf_keys.max(1).sum()), _INT64_MAX],
        )

    def count(
        self, margin: np.ndarray, member_id: np.ndarray, churn: np.ndarray
    ) -> np.ndarray:
        """Return per-bin member and churner counts, and both keys' minima and bitwise-inverted maxima."""
        margin_key = np.rint(-margin * MARGIN_GRID).astype(np.int64)
        in_bounds = (margin_key >= self.low[0]) & (margin_key <= self.high[0])
        in_bounds &= (member_id >= self.low[1]) & (member_id <= self.high[1])
        candidates = np.flatnonzero(in_bounds)
        axis = int(self.low[0] == self.high[0])
        keys = np.stack([margin_key[candidates], member_id[candidates]])
        width = (self.high[axis] - self.low[axis]) // BINS + 1
        offsets = (keys[axis] - self.low[axis]).view(np.uint64)
        bins = (offsets // np.uint64(width)).astype(np.intp)
        counts = np.full((6, BINS), _INT64_MAX)
        counts[:2] = np.bincount(bins, minlength=BINS), np.bincount(
            bins, churn[candidates], BINS
        )
        for minima, values in zip(counts[2:], [*keys, *~keys], strict=True):
            np.minimum.at(minima, bins, values)
        return counts.ravel()

    def narrowed(self, counts: np.ndarray) -> Self:
        """Return the next state given a pass's counts; the search ends when ``open_places`` is 0."""
        members, churners, *bounds = counts.reshape(6, BINS)
        cutoff_bin = np.searchsorted(members.cumsum(), self.open_places)
        remaining = self.open_places - int(members[:cutoff_bin].sum())
        hits = self.hits + int(churners[:cutoff_bin].sum())
        low = [int(row[cutoff_bin]) for row in bounds[:2]]
        high = [~int(row[cutoff_bin]) for row in bounds[2:]]
        if (
            remaining == members[cutoff_bin]
            or churners[cutoff_bin] in (0, members[cutoff_bin])
            or low == high
        ):
            return self._replace(
                open_places=0, hits=hits + min(remaining, int(churners[cutoff_bin]))
            )
        return type(self)(remaining, hits, low, high)


def merge_counts(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine the results of ``TopKSearch.count`` on two sets of members."""
    merged = np.minimum(first, second)
    merged[: 2 * BINS] = first[: 2 * BINS] + second[: 2 * BINS]
    return merged
