"""Executor-side stages of a boosting pass: build gradient histograms, merge them, find splits.

Gradients are summed as fixed-point integers. The sums are therefore exact, and a model does not
depend on how members are partitioned or on the order in which partial sums arrive.

A histogram has a cell for each node and bin, plus one per node for its total. It is stored sparsely
as three rows: the indices, gradients and Hessians of the non-zero cells. Its cost therefore scales
with the number of non-zero feature values rather than the number of features.

When the parent histograms are available, only the smaller child of each node is aggregated.
Its sibling is derived exactly by histogram subtraction.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from staymark.models.blocks import Block, BlockDecisions, pack, factorize, unpack, views
from staymark.models.forest import NO_SPLIT, SplitDecisions, Forest, sigmoid
from staymark.models.top_k import MARGIN_GRID, TopKSearch, merge_counts

# Serialize this module with task closures, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 60_000
# A gradient and a Hessian are packed into one int64 for summing. Each Hessian is at most a quarter
# of the quantization scale, so fewer than 2^14 of them fit the low bits, and gradients use the rest.
_ROWS_PER_SUM = 2**14 - 1
QUANTIZATION_SCALE = 2**18
_HESSIAN_BITS = 30
# Aggregate into a dense array if it has at most this many cells per input value.
_DENSE_CELLS_PER_VALUE = 8
# Also use a dense array if it has at most this many cells in total.
_SMALL_HISTOGRAM_CELLS = 2**18

# A row with a null fit holds a block. The following rows hold its margins, one row per fit.
BLOCKS_SCHEMA = "fit int, content binary"
SUMS_SCHEMA = "fit int, sums binary, ranked binary, width int"
SPLITS_SCHEMA = "fit int, splits binary, ranked binary, sums binary"

SPLIT = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("gain", "f8"),
        ("value", "2f8"),
        ("cover", "2f8"),
    ]
)

# Feature indices. Ranges keep large feature sets compact enough to send with every pass.
Positions = Sequence[int | range]


class Bins(NamedTuple):
    """Candidate splits, sorted by feature and threshold.

    Bin ``i`` holds the values above ``threshold[i]``, up to and including the same feature's next
    threshold. Values up to a feature's first threshold are in no bin.
    """

    feature: np.ndarray
    threshold: np.ndarray

    @classmethod
    def of(cls, features: int, feature: np.ndarray, threshold: np.ndarray) -> Self:
        """Build bins from sorted thresholds, adding one at 0 for each of ``features`` features."""
        feature_ids = np.arange(features, dtype=np.int32)
        insert_at = feature + (threshold > 0)
        zeros = np.zeros(features)
        return cls(
            np.insert(feature_ids, insert_at, feature),
            np.insert(zeros, insert_at, threshold),
        )

    def __reduce__(self) -> tuple:
        """Pickle only non-zero thresholds, so the payload does not grow with the feature count."""
        is_nonzero = self.threshold != 0
        return self.of, (
            int(self.feature[-1]) + 1,
            self.feature[is_nonzero],
            self.threshold[is_nonzero],
        )


class Step(NamedTuple):
    """The parameters of one pass for one fit.

    ``finished`` holds the trees not yet added to the stored margins. The current tree has the splits
    in ``growing``, splits all nodes at ``level`` next, and samples rows and features using ``seed``.
    ``sides`` selects which child of each parent to aggregate, if the parent histograms are known.
    ``keeps_sums`` requests that this level's histograms be returned with its splits.
    """

    settings: Mapping[str, float]
    intercept: float
    churner_weight: float
    held_out: int | None
    without: Positions
    only: Positions | None
    level: int
    seed: int
    search: TopKSearch | None
    finished: Forest | None
    growing: np.ndarray | None
    sides: np.ndarray | None = None
    keeps_sums: bool = False

    @property
    def summed_nodes(self) -> int:
        """The number of nodes whose histograms are built directly from rows."""
        return 2 ** self.level if self.sides is None else len(self.sides)

    def without_trees(self) -> Self:
        """Return a much smaller copy without the trees, which merging and split finding don't need."""
        return self._replace(finished=None, growing=None)

    def plain(self) -> tuple:
        """Convert the step to built-in tuples, which are pickled without any class definitions."""
        search, finished = (
            field and tuple(field) for field in (self.search, self.finished)
        )
        return tuple(self._replace(search=search, finished=finished))

    @classmethod
    def from_plain(cls, *values: object) -> Self:
        """Rebuild a step from the output of ``plain``."""
        step = cls(*values)
        search = step.search and TopKSearch(*step.search)
        return step._replace(
            search=search, finished=step.finished and Forest(*step.finished)
        )


# The steps of the fits in a pass, keyed by fit ID.
Steps = Mapping[int, Step]
SerializedSteps = Mapping[int, tuple]
Batches = Iterable[pa.RecordBatch]


class HistogramTasks:
    """Partition functions shared by all passes over one binned table.

    Attributes:
        bins: The candidate splits.
        max_cells: The approximate limit on non-zero histogram cells held by a task.
    """

    def __init__(self, bins: Bins, max_cells: int):
        self.bins, self.max_cells = bins, max_cells

    def sum_gradients(
        self, batches: Batches, serialized_steps: SerializedSteps
    ) -> Iterator[pa.RecordBatch]:
        """Map: aggregate a partition into one row of histograms and held-out counts per fit.

        Sums that exceed ``max_cells`` are flushed early, so one scan serves any number of fits.
        Only cells for the features sampled for a fit's current tree are emitted.
        """
        steps = _deserialize_steps(serialized_steps)
        partials = (
            partial
            for block, decisions, fit, margins in _update_margins(
                batches, steps, self.bins
            )
            for partial in _compute_block_partials(
                block, decisions, fit, margins, steps[fit]
            )
        )
        for totals in _aggregate_partials(partials, self.max_cells, in_portions=True):
            yield _encode_sums(
                [
                    (fit, self._drawn(sums, steps[fit]), counts)
                    for fit, sums, counts in totals
                ]
            )

    def merge_sums(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Combine: merge the partial aggregates of each fit."""
        return map(
            _encode_sums, _aggregate_partials(_decode_sums(batches), self.max_cells)
        )

    def choose_splits(
        self,
        batches: Batches,
        serialized_steps: SerializedSteps,
        parent_histograms: Mapping[int, bytes],
    ) -> Iterator[pa.RecordBatch]:
        """Reduce: compute each node's best split and the held-out counts from all rows of a fit.

        ``parent_histograms`` holds the previous level's histograms for fits whose steps set ``sides``.
        """
        steps = _deserialize_steps(serialized_steps)
        bins = self.bins
        for totals in _aggregate_partials(_decode_sums(batches), self.max_cells):
            results = []
            for fit, sums, top_k_counts in totals:
                step = steps[fit]
                if step.sides is not None:
                    parent_sums = np.frombuffer(
                        parent_histograms[fit], np.int64
                    ).reshape(3, -1)
                    sums = _derive_sibling_histograms(
                        sums, parent_sums, step.sides, len(bins.feature) + 1
                    )
                retained_sums = sums if step.keeps_sums else sums[:, :0]
                results.append(
                    (
                        fit,
                        _find_best_splits(sums, step, bins),
                        top_k_counts,
                        retained_sums,
                    )
                )
            yield _to_record_batch(results, "splits", "ranked", "sums")

    def store_margins(
        self, batches: Batches, serialized_steps: SerializedSteps
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``BLOCKS_SCHEMA`` rows with each fit's finished trees added to its margins."""
        previous_block = None
        for block, _, fit, margins in _update_margins(
            batches, _deserialize_steps(serialized_steps), self.bins
        ):
            if block is not previous_block:
                yield from self.as_batches([(None, block.to_bytes())])
            yield from self.as_batches([(fit, margins.tobytes())])
            previous_block = block

    def as_batches(self, rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        """Convert each ``BLOCKS_SCHEMA`` row to its own record batch."""
        schema = pa.schema({"fit": pa.int32(), "content": pa.binary()})
        return (
            pa.record_batch([[fit], [content]], schema=schema) for fit, content in rows
        )

    def as_rows(self, batches: Batches) -> Iterator[tuple]:
        """Convert record batches of any schema to row tuples."""
        return (tuple(row.values()) for batch in batches for row in batch.to_pylist())

    def _drawn(self, sums: np.ndarray, step: Step) -> np.ndarray:
        feature = self.bins.feature
        bin_mask = np.append(
            _sampled_feature_mask(step, feature[-1] + 1).take(feature), True
        )
        return sums.compress(bin_mask.take(sums[0] % len(bin_mask)), axis=1)


def _deserialize_steps(serialized_steps: SerializedSteps) -> Steps:
    return {fit: Step.from_plain(*values) for fit, values in serialized_steps.items()}


def _compute_block_partials(
    block: Block, decisions: SplitDecisions, fit: int, margins: np.ndarray, step: Step
) -> Iterator[tuple]:
    """Yield a block's ``(fit, sums, top_k_counts)`` partials, skipping rows that don't contribute."""
    node_ids = np.arange(2**step.level)
    if step.sides is not None:
        # Aggregated children take their parent's index; the rest get an out-of-range sentinel.
        node_ids = np.where(
            node_ids % 2 == step.sides.repeat(2), node_ids // 2, len(step.sides)
        )
    node = decisions.named_leaves(step.growing, node_ids)
    is_included = (
        np.ones(len(node), bool)
        if step.held_out is None
        else block.fold != step.held_out
    )
    top_k_counts = np.empty(0, np.int64)
    if step.search is not None:
        rows = np.flatnonzero(~is_included)
        top_k_counts = step.search.count(
            margins[rows], block.member_id[rows], block.churn[rows]
        )
    if step.sides is not None:
        is_included &= node < len(step.sides)
    rows = np.flatnonzero(is_included)
    if (subsample := step.settings["subsample"]) < 1:
        # Multiplying a member's hash by the tree's odd seed gives a fresh uniform draw.
        rows = rows.compress(
            block.lottery.take(rows) * np.uint64(step.seed | 1) <= subsample * 2.0**64
        )
    for start in range(0, max(len(rows), 1), _ROWS_PER_SUM):
        chunk = rows[start : start + _ROWS_PER_SUM]
        yield fit, _build_histograms(
            block, chunk, node.take(chunk), margins.take(chunk), step
        ), top_k_counts
        top_k_counts = top_k_counts[:0]


def _build_histograms(
    block: Block, rows: np.ndarray, node: np.ndarray, margins: np.ndarray, step: Step
) -> np.ndarray:
    probability = sigmoid(step.intercept + margins)
    churn = block.churn.take(rows)
    weight = (np.array([1.0, step.churner_weight]) / _quantization_step(step)).take(
        churn
    )
    gradient = np.rint((probability - churn) * weight).astype(np.int64)
    hessian = np.rint(probability * (1 - probability) * weight).astype(np.int64)
    packed = (gradient << _HESSIAN_BITS) + hessian

    width, slot_count = block.codes, len(block.bins)
    size = step.summed_nodes * width
    offsets = node.astype(np.min_scalar_type(size))[:, None] * width
    entries = (
        (
            (codes + offsets[idx] if size > width else codes).ravel(),
            packed[idx].repeat(codes.shape[1]),
        )
        for idx, codes in block.entries(rows)
    )
    if size > _SMALL_HISTOGRAM_CELLS and len(rows):
        entries = [(cells.astype(np.intp), values[None]) for cells, values in entries]
        cells, sums = _sum_by_cell(entries, size)
        source_idx, slots = block.combinations.spelled_out(cells % width, slot_count)
        expanded = (cells // width).take(source_idx) * slot_count + slots, sums.take(
            source_idx, axis=1
        )
        slots, [sums] = _sum_by_cell([expanded], step.summed_nodes * slot_count)
    else:
        sums = np.zeros((step.summed_nodes if len(rows) else 0, width), np.int64)
        for cells, values in entries:
            np.add.at(sums.ravel(), cells.astype(np.intp), values)
        sums = block.combinations.by_slot(sums)
        slots = np.flatnonzero(sums != 0)
        sums = sums.take(slots)
    node = slots // slot_count
    cells = node * (block.bins[-1] + 1) + block.bins.take(slots - node * slot_count)
    return np.stack([cells, sums >> _HESSIAN_BITS, sums & (2**_HESSIAN_BITS - 1)])


def _derive_sibling_histograms(
    child_sums: np.ndarray, parent_sums: np.ndarray, sides: np.ndarray, width: int
) -> np.ndarray:
    """Complete a level's histograms by subtraction. ``child_sums`` is indexed by parent node."""

    def to_child_cells(cells: np.ndarray, side: np.ndarray) -> np.ndarray:
        return cells + ((np.arange(len(side)) + side) * width).take(cells // width)

    entries = [
        (to_child_cells(child_sums[0], sides), child_sums[1:]),
        (to_child_cells(parent_sums[0], 1 - sides), parent_sums[1:]),
        (to_child_cells(child_sums[0], 1 - sides), -child_sums[1:]),
    ]
    return np.vstack(_sum_by_cell(entries, 2 * len(sides) * width))


def _find_best_splits(sums: np.ndarray, step: Step, bins: Bins) -> np.ndarray:
    """Find each node's best split by regularised second-order gain (Chen and Guestrin, 2016)."""
    settings = step.settings
    nodes = np.arange(2**step.level)
    node, bin_idx = np.divmod(sums[0], len(bins.feature) + 1)
    is_total = bin_idx == len(bins.feature)
    total = np.zeros((2, len(nodes)), np.int64)
    total[:, node[is_total]] = sums[1:, is_total]

    candidates = np.flatnonzero(~is_total)
    node = node[candidates]
    bin_idx = bin_idx[candidates]
    bin_sums = sums[1:].take(candidates, axis=1)
    feature = bins.feature[bin_idx]
    is_group_start = (np.diff(node, prepend=-1) != 0) | (
        np.diff(feature, prepend=-1) != 0
    )
    group_ends = np.append(np.flatnonzero(is_group_start), len(node)) - 1
    prefix_sums = bin_sums.cumsum(axis=1)
    suffix_sums = (
        prefix_sums.take(group_ends[is_group_start.cumsum()], axis=1)
        - prefix_sums
        + bin_sums
    )
    # A node's first candidate sends no rows right, and is the fallback if no split is valid.
    node = np.append(nodes, node)
    right = np.hstack([np.zeros_like(total), suffix_sums])
    gradient, cover = np.stack(
        [total.take(node, axis=1) - right, right], axis=1
    ) * _quantization_step(step)

    shrunk_gradient = gradient - gradient.clip(
        -settings["reg_alpha"], settings["reg_alpha"]
    )
    newton_step = -shrunk_gradient / np.maximum(cover + settings["reg_lambda"], 1e-6)
    score = -(shrunk_gradient * newton_step).sum(axis=0)
    gain = score - score[node]
    is_valid = (gain > max(settings["gamma"], 1e-6)) & (
        cover >= settings["min_child_weight"]
    ).all(0)
    valid_gain = gain * is_valid
    max_gain = np.zeros(len(nodes))
    np.maximum.at(max_gain, node, valid_gain)
    top_candidates = np.flatnonzero(valid_gain == max_gain[node])
    best = top_candidates[np.unique(node[top_candidates], return_index=True)[1]]

    splits = np.empty(len(nodes), SPLIT)
    splits["feature"] = np.append(np.full(len(nodes), NO_SPLIT), feature)[best]
    # Thresholds across consecutive empty bins give the same split, so use the lowest.
    gap_start = np.append(
        np.zeros_like(nodes), (np.roll(bin_idx, 1) + 1) * ~is_group_start
    )[best]
    lowest_bin = np.maximum(gap_start, np.searchsorted(bins.feature, splits["feature"]))
    splits["threshold"] = np.where(
        splits["feature"] == NO_SPLIT, 0.0, bins.threshold[lowest_bin]
    )
    splits["gain"] = gain[best]
    splits["cover"] = cover[:, best].T
    # Round to a binary grid so that margins do not depend on how trees are grouped for summing.
    value = settings["learning_rate"] * newton_step[:, best].T
    splits["value"] = np.rint(value * MARGIN_GRID) / MARGIN_GRID
    return splits


def _sampled_feature_mask(step: Step, features: int) -> np.ndarray:
    """Return a boolean mask of the features sampled for the current tree."""
    mask = (
        step.only is None or _positions_to_mask(step.only, features)
    ) & ~_positions_to_mask(step.without, features)
    eligible = np.flatnonzero(mask)
    sample_size = int(np.ceil(step.settings["colsample_bytree"] * len(eligible)))
    if sample_size < len(eligible):
        mask[np.random.default_rng(step.seed).permutation(eligible)[sample_size:]] = (
            False
        )
    return mask


def _positions_to_mask(positions: Positions, features: int) -> np.ndarray:
    mask = np.zeros(features, bool)
    for span in (
        item if isinstance(item, range) else range(item, item + 1) for item in positions
    ):
        mask[span.start : span.stop : span.step] = True
    return mask


def _quantization_step(step: Step) -> float:
    return max(step.churner_weight, 1.0) / QUANTIZATION_SCALE


def _update_margins(batches: Batches, steps: Steps, bins: Bins) -> Iterator[tuple]:
    """Yield ``(block, decisions, fit, margins)`` with all finished trees added to the margins."""
    tree_splits = [
        array
        for step in steps.values()
        for array in (step.finished.splits, step.growing)
    ]
    splits = np.unique(np.concatenate(tree_splits, axis=None))
    previous_block = None
    for block, fit, margins in _read_blocks(batches, steps, bins):
        if block is not previous_block:
            previous_block = block
            decisions = BlockDecisions(block, bins, splits)
        if steps[fit].finished.size:
            margins = margins + steps[fit].finished.margins(decisions)
        yield block, decisions, fit, margins


def _read_blocks(batches: Batches, steps: Steps, bins: Bins) -> Iterator[tuple]:
    """Yield ``(block, fit, margins)`` from ``BLOCKS_SCHEMA`` rows or from per-member rows.

    A per-member row holds the initial margin shared by all fits, and a lane that selects its fits.
    """
    for has_blocks, group in groupby(
        batches, lambda batch: "content" in batch.schema.names
    ):
        if has_blocks:
            for batch in group:
                for fit, content in zip(
                    batch[0].to_pylist(), views(batch[1]), strict=True
                ):
                    if fit is None:
                        block = Block.from_bytes(content)
                    elif fit in steps:
                        yield block, fit, np.require(
                            np.frombuffer(content), requirements="A"
                        )
            continue
        for members in _rebatch(group, BLOCK_ROWS):
            block, order = Block.of(members, bins.feature)
            margins = unpack(members["margins"], np.float64)[0].take(order)
            lane, num_lanes = members["lane"][0].as_py(), members["lanes"][0].as_py()
            yield from (
                (block, fit, margins) for fit in steps if fit % num_lanes == lane
            )


def _rebatch(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``size``; the last batch may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        while batch.num_rows:
            buffer.append(batch[: size - num_rows])
            batch = batch[size - num_rows :]
            num_rows = num_rows + buffer[-1].num_rows
            if num_rows == size:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, num_rows = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _sum_by_cell(entries: Sequence[tuple], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``(cells, value rows)`` by cell index (all below ``size``) and return the non-zero cells."""
    indices = [cells for cells, _ in entries]
    unique_cells = None
    ends = np.cumsum(list(map(len, indices)))
    if size > _DENSE_CELLS_PER_VALUE * ends[-1]:
        unique_cells, codes = factorize(np.concatenate(indices))
        indices = np.split(codes, ends[:-1])
        size = len(unique_cells)
    sums = np.zeros((len(entries[0][1]), size), np.int64)
    for cells, (_, rows) in zip(indices, entries, strict=True):
        for total, values in zip(sums, rows, strict=True):
            np.add.at(total, cells, values)
    nonzero = np.flatnonzero((sums != 0).any(axis=0))
    return nonzero if unique_cells is None else unique_cells[nonzero], sums.take(
        nonzero, axis=1
    )


def _aggregate_partials(
    partials: Iterable[tuple], max_cells: int, in_portions: bool = False
) -> Iterator[list]:
    """Yield one ``(fit, sums, top_k_counts)`` per fit per list; ``in_portions`` bounds list size."""
    buffer, num_cells = [], 0
    for partial in partials:
        buffer.append(partial)
        num_cells += partial[1].shape[1]
        if num_cells > max_cells:
            buffer = _merge_partials_by_fit(buffer)
            num_cells = sum(sums.shape[1] for _, sums, _ in buffer)
            if in_portions and num_cells > max_cells // 2:
                yield buffer
                buffer, num_cells = [], 0
            max_cells = max(max_cells, 2 * num_cells)
    if buffer:
        yield _merge_partials_by_fit(buffer)


def _merge_partials_by_fit(partials: Iterable[tuple]) -> list[tuple]:
    totals = []
    for fit, group in groupby(sorted(partials, key=itemgetter(0)), itemgetter(0)):
        _, histograms, counts = zip(*group, strict=True)
        if len(histograms) > 1:
            size = max(sums[0].max(initial=0) for sums in histograms) + 1
            histograms = [
                np.vstack(
                    _sum_by_cell([(sums[0], sums[1:]) for sums in histograms], size)
                )
            ]
        counts = list(filter(len, counts)) or counts[:1]
        totals.append((fit, histograms[0], reduce(merge_counts, counts)))
    return totals


def _to_record_batch(results: Sequence[tuple], *names: str) -> pa.RecordBatch:
    def to_binary_array(arrays: Sequence[np.ndarray]) -> pa.Array:
        buffers = [array.ravel().view(np.uint8) for array in arrays]
        return pack(np.concatenate(buffers), np.cumsum([0, *map(len, buffers)]))

    fits, *columns = zip(*results, strict=True)
    return pa.record_batch(
        [pa.array(fits, pa.int32()), *map(to_binary_array, columns)], ["fit", *names]
    )


def _encode_sums(totals: Sequence[tuple]) -> pa.RecordBatch:
    """Encode totals as ``SUMS_SCHEMA`` rows, downcasting each histogram to int32 if its values fit."""
    downcast = [
        (
            fit,
            sums.astype(np.int32) if np.abs(sums).max(initial=0) < 2**31 else sums,
            top_k_counts,
        )
        for fit, sums, top_k_counts in totals
    ]
    widths = pa.array([sums.itemsize for _, sums, _ in downcast], pa.int32())
    return _to_record_batch(downcast, "sums", "ranked").append_column("width", widths)


def _decode_sums(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        columns = batch.select(["fit", "sums", "ranked", "width"]).columns
        for fit, sums, top_k_counts, width in zip(*columns, strict=True):
            values = np.frombuffer(sums.as_buffer(), f"i{width.as_py()}").astype(
                np.int64
            )
            yield fit.as_py(), values.reshape(3, -1), np.frombuffer(
                top_k_counts.as_buffer(), np.int64
            )
