"""Encode a block's frequently co-occurring bins as single codes to reduce histogram updates.

Correlated features, such as a term's count and ratio or a member's sessions and active days, have
far fewer distinct combinations than there are members. Gradients are summed per combination and
then added to each of its bins. The sums are integers, so the histograms are bit-for-bit identical.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value with task closures, so executors only need NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Only the most frequent features are combined, and each can only join one of the latest groups.
_MAX_CANDIDATE_FEATURES = 192
_MAX_OPEN_GROUPS = 4
_MAX_GROUP_SIZE = 6
# Cost of adding a combination's sums to one of its bins, measured in member entries.
_ENTRIES_PER_PART = 12


class Combinations(NamedTuple):
    """A block's bin combinations. *Codes* number the slots, then padding, then the combinations.

    Attributes:
        spelling: One row of slots per combination, filled out with the padding code.
        slots: The slots that belong to combinations and therefore never occur individually.
        codes: The codes of the combinations containing each of those slots, in slot order.
        firsts: The start offset of each of those slots in ``codes``.
    """

    spelling: np.ndarray
    slots: np.ndarray
    codes: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, slot_table: np.ndarray, pad_code: int) -> Self:
        """Build the combinations from a table with one row of slots per combination."""
        rows, cols = np.nonzero(slot_table != pad_code)
        flat_slots = slot_table[rows, cols]
        order = flat_slots.argsort(kind="stable")
        slots, starts = np.unique(flat_slots[order], return_index=True)
        codes = (rows[order] + pad_code + 1).astype(
            np.min_scalar_type(pad_code + len(slot_table))
        )
        return cls(
            slot_table.astype(np.min_scalar_type(pad_code)), slots, codes, starts
        )

    def by_slot(self, code_sums: np.ndarray) -> np.ndarray:
        """Aggregate sums with one column per code into sums with one column per slot."""
        slot_sums = code_sums[:, : -len(self.spelling) - 1].copy()
        combination_sums = code_sums.take(self.codes, axis=1, mode="clip")
        slot_sums[:, self.slots] = np.add.reduceat(
            combination_sums, self.firsts, axis=1
        )
        return slot_sums

    def spelled_out(
        self, codes: np.ndarray, pad_code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode ``codes`` into parallel arrays of source indices and slots."""
        single = np.flatnonzero(codes < pad_code)
        combined = np.flatnonzero(codes > pad_code)
        slot_table = self.spelling.take(codes[combined] - pad_code - 1, axis=0)
        rows, cols = np.nonzero(slot_table != pad_code)
        return np.append(single, combined[rows]), np.append(
            codes[single], slot_table[rows, cols]
        )


class _FeatureGroup(NamedTuple):
    """A group's combination ID per member (0 if none) and slots per combination (-1 if absent)."""

    numbers: np.ndarray
    spelling: np.ndarray

    def joined(self, other: Self) -> tuple[int, Self]:
        """Return the net number of entries saved by merging with ``other``, and the new group."""
        width = len(other.spelling)
        is_full = self.spelling.shape[1] == _MAX_GROUP_SIZE
        if is_full or len(self.spelling) * width > 2 * len(self.numbers):
            return 0, self
        pairs = self.numbers * width + other.numbers
        counts = np.bincount(pairs, minlength=len(self.spelling) * width).reshape(
            -1, width
        )
        counts[0, 0] = 1
        left_ids, right_ids = np.nonzero(counts)
        slot_table = np.hstack([self.spelling[left_ids], other.spelling[right_ids]])
        added_slots = np.count_nonzero(slot_table >= 0) - np.count_nonzero(
            self.spelling >= 0
        )
        ids = ((counts > 0).cumsum(dtype=np.int32) - 1).take(pairs)
        return counts[1:, 1:].sum() - added_slots * _ENTRIES_PER_PART, type(self)(
            ids, slot_table
        )


def combine_features(
    slots: np.ndarray, sizes: np.ndarray, slot_to_feature: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Combinations]:
    """Compress members' slots, plus the totals slot, into row indices, codes and combinations."""
    num_members = len(sizes)
    totals_slot = len(slot_to_feature)
    rows = np.arange(num_members).repeat(sizes)
    pad_code = totals_slot + 1
    groups = [
        _FeatureGroup(np.ones(num_members, np.int32), np.array([[-1], [totals_slot]]))
    ]
    for feature in _iter_features_by_frequency(
        rows, slots, slot_to_feature, num_members
    ):
        open_indices = range(len(groups))[-_MAX_OPEN_GROUPS:]
        candidates = [(*groups[i].joined(feature), i) for i in open_indices]
        savings, group, i = max(candidates, key=lambda candidate: candidate[0])
        if savings > 0:
            groups[i] = group
        else:
            groups.append(feature)

    entries = []
    slot_table = np.empty((0, _MAX_GROUP_SIZE), np.intp)
    for ids, slot_ids in (group for group in groups if group.spelling.shape[1] > 1):
        row_ids = np.flatnonzero(ids)
        entries.append((row_ids, ids[row_ids] + pad_code + len(slot_table)))
        padding = np.full((len(slot_ids), _MAX_GROUP_SIZE - slot_ids.shape[1]), -1)
        slot_table = np.vstack([slot_table, np.hstack([slot_ids, padding])[1:]])
    combinations = Combinations.of(
        np.where(slot_table < 0, pad_code, slot_table), pad_code
    )
    is_single = np.ones(pad_code, bool)
    is_single[combinations.slots] = False
    for row_ids, slot_ids in (
        (rows, slots),
        (np.arange(num_members), np.full(num_members, totals_slot)),
    ):
        uncombined = np.flatnonzero(is_single.take(slot_ids))
        entries.append((row_ids[uncombined], slot_ids[uncombined]))
    return *map(np.concatenate, zip(*entries, strict=True)), combinations


def _iter_features_by_frequency(
    rows: np.ndarray, slots: np.ndarray, slot_to_feature: np.ndarray, num_members: int
) -> Iterator[_FeatureGroup]:
    """Yield single-feature groups, most frequent first, so co-occurring features are adjacent."""
    rows_by_slot = rows.take(slots.argsort(kind="stable"))
    counts = np.bincount(slots, minlength=len(slot_to_feature))
    offsets = np.append(0, counts.cumsum())
    bounds = np.append(np.unique(slot_to_feature, return_index=True)[1], len(counts))
    for i in np.argsort(-np.diff(offsets[bounds]), kind="stable")[
        :_MAX_CANDIDATE_FEATURES
    ]:
        start, end = bounds[i : i + 2]
        ids = np.zeros(num_members, np.int32)
        bin_indices = np.arange(1, end - start + 1)
        ids[rows_by_slot[offsets[start] : offsets[end]]] = bin_indices.repeat(
            counts[start:end]
        )
        yield _FeatureGroup(ids, np.append(-1, np.arange(start, end))[:, None])
