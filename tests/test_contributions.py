"""Test that feature contributions to the margin are computed per leaf, not per member."""

import numpy as np

from staymark.models.forest import SparseEntries, Forest


def test_expected_values_are_looked_up_once_per_leaf(monkeypatch):
    forest = Forest.blank(trees=1, depth=2)
    forest.feature[:], forest.value[:], forest.cover[:] = [0, 1, 1], [0, 2, 4, 10], 1
    values = np.tile([[0.0, 0], [0, 1], [1, 0], [1, 1]], (25, 1))
    rows, features = np.nonzero(values)
    lookup_sizes = []

    class SpyArray(np.ndarray):
        def __getitem__(self, indices):
            result = np.asarray(self)[indices]
            lookup_sizes.append(result.size)
            return result

    expected_values = forest._expected_values().view(SpyArray)
    monkeypatch.setattr(Forest, "_expected_values", lambda _: expected_values)
    _, contribs = forest.contributions(
        SparseEntries(100, rows, features, values[rows, features])
    )
    np.testing.assert_array_equal(
        contribs, np.tile([[-3, -1], [-3, 1], [3, -3], [3, 3]], (25, 1))
    )
    assert max(lookup_sizes) == 4
