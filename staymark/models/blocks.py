"""Blocks of binned members, laid out once and reused across hundreds of training passes.

Each pass needs two lookups from a block: the members that go right at a split, and the bins of a
subset of members. Entries are stored both by feature and by member, so neither requires a search.
"""

import pickle
import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from staymark.models.combinations import Combinations, combine_features
from staymark.models.forest import SplitDecisions, sort_key

# Pickle this module by value with task closures, so executors only need NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Features present in at least this fraction of a block's members are stored as dense columns.
_DENSE_COLUMN_THRESHOLD = 0.25
# Approximate number of entries per batch, chosen to fit in the CPU cache.
_ENTRIES_PER_BATCH = 32_768
# Serialized arrays are aligned to this many bytes to allow zero-copy reads.
_WORD_BYTES = 8


class Block(NamedTuple):
    """A batch of binned members, sorted by entry count. A *slot* is an index into ``bins``.

    Attributes:
        bins: The bins present in this block, plus a final totals bin containing every member.
        combinations: The codes that each represent multiple slots.
        tables: One row of codes per member, grouped into one table per row width. Rows are padded
            with the index one past the last slot.
        columns: For each dense feature, every member's 1-based index among that feature's bins in
            this block, or 0 if the feature is missing.
        holders: The row indices of the members in each slot of the sparse features, in slot order.
        offsets: The start offset of each slot in ``holders``.
    """

    member_id: np.ndarray
    churn: np.ndarray
    fold: np.ndarray
    lottery: np.ndarray
    bins: np.ndarray
    combinations: Combinations
    tables: list[np.ndarray]
    columns: dict[int, np.ndarray]
    holders: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, bin_to_feature: np.ndarray
    ) -> tuple[Self, np.ndarray]:
        """Build a block from a record batch and return it with each member's source row index."""
        bin_ids, sizes = unpack(batch["bins"], np.int32)
        used_bins, slots = factorize(bin_ids)
        slots = slots.astype(np.min_scalar_type(len(used_bins) + 1))
        rows, codes, combinations = combine_features(
            slots, sizes, bin_to_feature[used_bins]
        )
        codes = codes.astype(
            np.min_scalar_type(len(used_bins) + 1 + len(combinations.spelling))
        )
        lengths = np.bincount(rows)
        order = lengths.argsort(kind="stable")
        ranks = order.argsort().astype(np.min_scalar_type(len(order)))
        sorted_codes = codes.take(ranks.take(rows).argsort(kind="stable"))
        batch = batch.select(["member_id", "churn", "fold", "lottery"]).take(order)
        block = cls(
            batch["member_id"].to_numpy(),
            batch["churn"].to_numpy().astype(np.int8),
            batch["fold"].to_numpy(),
            batch["lottery"].to_numpy().view(np.uint64),
            np.append(used_bins, len(bin_to_feature)),
            combinations,
            _group_by_member(sorted_codes, lengths[order], len(used_bins) + 1),
            *_group_by_feature(
                slots, ranks.repeat(sizes), bin_to_feature[used_bins], len(order)
            ),
        )
        return block, order

    @classmethod
    def from_bytes(cls, buffer: pa.Buffer) -> Self:
        """Deserialize the output of ``to_bytes``. The arrays are zero-copy views of ``buffer``."""
        [num_parts] = np.frombuffer(buffer, np.int64, 1)
        sizes = np.frombuffer(buffer, np.int64, num_parts, _WORD_BYTES)
        padded_sizes = sizes + -sizes % _WORD_BYTES
        starts = _WORD_BYTES * (num_parts + 1) + padded_sizes.cumsum() - padded_sizes
        layout, *arrays = map(buffer.slice, starts.tolist(), sizes.tolist())
        block = cls(*pickle.loads(layout, buffers=arrays))
        return block._replace(combinations=Combinations(*block.combinations))

    def to_bytes(self) -> bytes:
        """Serialize as a header (part count and sizes), the pickled layout, and the arrays."""
        fields = tuple(self._replace(combinations=tuple(self.combinations)))
        arrays = []
        parts = [
            pickle.dumps(fields, pickle.HIGHEST_PROTOCOL, buffer_callback=arrays.append)
        ]
        parts += [array.raw() for array in arrays]
        header = np.array([len(parts), *map(len, parts)], np.int64)
        padded = (
            chunk for part in parts for chunk in (part, bytes(-len(part) % _WORD_BYTES))
        )
        return b"".join([header.tobytes(), *padded])

    @property
    def codes(self) -> int:
        """The total number of codes, including slots, the padding code and combinations."""
        return len(self.bins) + 1 + len(self.combinations.spelling)

    def entries(self, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of ``rows`` (sorted ascending), each with a table of its members' codes."""
        offsets = np.cumsum([0, *map(len, self.tables)])
        ranges = pairwise(rows.searchsorted(offsets).tolist())
        for table, offset, (start, end) in zip(
            self.tables, offsets[:-1], ranges, strict=True
        ):
            batch_size = _ENTRIES_PER_BATCH // table.shape[1] + 1
            for batch_start in range(start, end, batch_size):
                batch = slice(batch_start, min(batch_start + batch_size, end))
                yield batch, table.take(rows[batch] - offset, axis=0)


class BlockDecisions(SplitDecisions):
    """``SplitDecisions`` for a block's members. Every split must fall on a bin boundary."""

    def __init__(
        self, block: Block, cuts: tuple[np.ndarray, np.ndarray], splits: np.ndarray
    ):
        self.members = len(block.churn)
        self._splits = splits
        self._goes_right = np.zeros((len(splits), self.members), bool)
        features, thresholds = (array[block.bins[:-1]] for array in cuts)
        targets = splits.real.astype(np.intp)
        starts = features.searchsorted(targets)
        ends = features.searchsorted(targets, "right")
        cut_slots = sort_key(features, thresholds).searchsorted(splits)
        slot_ranges = np.column_stack([targets, starts, cut_slots, ends]).tolist()
        for mask, (feature, start, cut, end) in zip(
            self._goes_right, slot_ranges, strict=True
        ):
            if feature in block.columns:
                np.greater(block.columns[feature], cut - start, out=mask)
            else:
                mask[
                    block.holders[block.offsets[cut] : block.offsets[end]].astype(
                        np.intp
                    )
                ] = True


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric rows as binary values, which move to and from the JVM far faster than arrays."""
    ends = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, ends, pa.py_buffer(values)]
    )


def unpack(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a packed column and the number of values per row."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // values.itemsize


def views(column: pa.Array) -> list[pa.Buffer]:
    """Return zero-copy views of a binary column's values. Arrow scalars would copy them."""
    values, sizes = unpack(column, np.uint8)
    return list(map(pa.py_buffer, np.split(values, sizes.cumsum())[:-1]))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices, faster than ``np.unique``."""
    encoded = pa.array(values).dictionary_encode()
    uniques, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, inverse.take(encoded.indices.to_numpy())


def _group_by_member(
    codes: np.ndarray, sizes: np.ndarray, pad_code: int
) -> list[np.ndarray]:
    # Widths grow in steps of up to 25%, which limits both the number of tables and the padding.
    steps = 2 ** np.maximum(np.frexp(sizes)[1] - 3, 1)
    widths, counts = np.unique(-(-sizes // steps) * steps, return_counts=True)
    tables, start = [], 0
    for width, lengths in zip(
        widths, np.split(sizes, counts.cumsum()[:-1]), strict=True
    ):
        table = np.full((len(lengths), width), pad_code, codes.dtype)
        end = start + lengths.sum()
        table[np.arange(width) < lengths[:, None]] = codes[start:end]
        tables.append(table)
        start = end
    return tables


def _group_by_feature(
    slots: np.ndarray, rows: np.ndarray, slot_to_feature: np.ndarray, num_members: int
) -> tuple:
    rows = rows.take(slots.argsort(kind="stable"))
    counts = np.bincount(slots, minlength=len(slot_to_feature))
    offsets = np.append(0, counts.cumsum())
    features, starts = np.unique(slot_to_feature, return_index=True)
    bounds = np.append(starts, len(counts))
    is_dense = np.diff(offsets[bounds]) >= num_members * _DENSE_COLUMN_THRESHOLD
    columns = {}
    for i in np.flatnonzero(is_dense):
        start, end = bounds[i : i + 2]
        column = columns[int(features[i])] = np.zeros(
            num_members, np.min_scalar_type(end - start)
        )
        bin_indices = np.arange(1, end - start + 1).repeat(counts[start:end])
        column[rows[offsets[start] : offsets[end]]] = bin_indices
    is_sparse = ~is_dense.repeat(np.diff(bounds))
    return (
        columns,
        rows[is_sparse.repeat(counts)],
        np.append(0, (counts * is_sparse).cumsum()),
    )
