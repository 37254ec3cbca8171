"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) whose width scales with the data.

Each item increments one counter in every row of the sketch. Its estimated count is the minimum of
those counters, which never underestimates. Counters saturate at 2, since only duplicates matter.

A fixed-size sketch would saturate and flag everything as a duplicate, and one that grows with the
data cannot be broadcast, so the full sketch is never materialised in one place. Each *source*, a
bounded partition of the data, sketches its own items. The sketches are shuffled by *stripe*, a range
of counters, and merged. Each source then receives only its own counters that are saturated globally.

A single source leaves most counters at 0, so sketches are stored sparsely, as a sorted list of
counter indices in which each index is repeated as many times as its count.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymark.llm import arrays
from staymark.llm.tables import stage_table

STRIPE_SCHEMA = "source long, stripe long, counters binary"
# Approximate maximum number of sketches merged per task. Larger inputs use tree aggregation.
FAN_IN = 1_024

_SATURATION_COUNT = 2
_ROW_SEED = 0x9E3779B97F4A7C15


class SketchShape(NamedTuple):
    """Sketch layout: ``depth`` x ``width`` counters, ``sources`` inputs, ``span`` counters per stripe."""

    depth: int
    width: int
    sources: int
    span: int
    fan_in: int

    @classmethod
    def of(cls, depth: int, width: int, sources: int, fan_in: int = FAN_IN) -> Self:
        """Create a shape in which each task's input stripes total about the size of one sketch."""
        if min(depth, width, fan_in - 1) < 1:
            raise ValueError(
                "a sketch needs a row, a counter and a fan-in of at least 2"
            )
        return cls(
            depth, width, sources, 1 << (depth * width).bit_length(), fan_in
        ).finer(sources)

    def finer(self, sources: int) -> Self:
        """Return the shape for ``sources`` inputs, dividing the stripe span by a power of two."""
        halvings = min(sources, self.fan_in).bit_length()
        return self._replace(sources=sources, span=max(self.span >> halvings, 1))

    def counters(self, hashes: np.ndarray, row: int) -> np.ndarray:
        """Map 64-bit item hashes to their counter indices in one sketch row."""
        column = arrays.splitmix64(
            hashes + np.uint64(row * _ROW_SEED % 2**64)
        ) % np.uint64(self.width)
        return column.view(np.int64) * self.depth + row


def sketch(source: int, hashes: np.ndarray, shape: SketchShape) -> pa.RecordBatch:
    """Build one source's sketch from its item hashes, as rows of ``STRIPE_SCHEMA``."""
    row_counters = [shape.counters(hashes, row) for row in range(shape.depth)]
    return _split_into_stripes(source, _merge_sketches(row_counters), shape.span)


def find_saturated_counters(sketches: DataFrame, shape: SketchShape) -> DataFrame:
    """Merge all sources' sketches and filter each to the counters that are saturated globally.

    If the number of sources exceeds the fan-in, sources are first merged in groups (the ``team``
    column), and the group sketches are split into narrower stripes. This bounds the input of each
    task without producing tiny stripes.
    """
    if shape.sources <= shape.fan_in:
        return sketches.groupBy("stripe").applyInArrow(
            _find_saturated_in_stripes, STRIPE_SCHEMA
        )

    parent_shape = shape.finer(math.ceil(shape.sources / shape.fan_in))

    def merge_group(stripes: pa.Table) -> pa.Table:
        merged = _merge_sketches(_decode_counters(stripes))
        return pa.table(
            _split_into_stripes(stripes["team"][0].as_py(), merged, parent_shape.span)
        )

    group_id = F.pmod(F.xxhash64("source"), F.lit(parent_shape.sources))
    grouped = (
        stage_table(sketches).withColumn("team", group_id).groupBy("team", "stripe")
    )
    group_sketches = grouped.applyInArrow(merge_group, STRIPE_SCHEMA)
    saturated = find_saturated_counters(group_sketches, parent_shape).selectExpr(
        "source AS team",
        f"stripe div {shape.span // parent_shape.span} AS stripe",
        "counters",
    )
    return grouped.cogroup(saturated.groupBy("team", "stripe")).applyInArrow(
        _propagate_saturated, STRIPE_SCHEMA
    )


def find_candidate_duplicates(
    hashes: np.ndarray, saturated: pa.Table, shape: SketchShape
) -> np.ndarray:
    """Return the indices of the items whose counters are all saturated.

    ``saturated`` holds the output of ``find_saturated_counters`` for the items' source.
    """
    counters = _merge_sketches(_decode_counters(saturated))
    indices = np.arange(len(hashes))
    for row in range(shape.depth):
        row_counters = counters[counters % shape.depth == row]
        is_saturated = pc.is_in(
            shape.counters(hashes[indices], row), pa.array(row_counters)
        )
        indices = indices[is_saturated.to_numpy(zero_copy_only=False)]
    return indices


def _merge_sketches(sketches: Sequence[np.ndarray]) -> np.ndarray:
    counters = np.sort(np.concatenate([np.empty(0, np.int64), *sketches]))
    return np.delete(
        counters,
        _SATURATION_COUNT
        + np.flatnonzero(counters[_SATURATION_COUNT:] == counters[:-_SATURATION_COUNT]),
    )


def _find_saturated_in_stripes(stripes: pa.Table) -> pa.Table:
    sketches = _decode_counters(stripes)
    merged = _merge_sketches(sketches)
    return _filter_to_saturated(
        stripes, sketches, merged[1:][merged[1:] == merged[:-1]]
    )


def _propagate_saturated(stripes: pa.Table, answers: pa.Table) -> pa.Table:
    return _filter_to_saturated(
        stripes, _decode_counters(stripes), _merge_sketches(_decode_counters(answers))
    )


def _filter_to_saturated(
    stripes: pa.Table, sketches: Sequence[np.ndarray], saturated: np.ndarray
) -> pa.Table:
    padded = np.append(saturated, -1)
    filtered = [
        _encode_counters(
            counters[padded[np.searchsorted(saturated, counters)] == counters]
        )
        for counters in sketches
    ]
    return stripes.select(["source", "stripe"]).append_column("counters", [filtered])


def _split_into_stripes(source: int, counters: np.ndarray, span: int) -> pa.RecordBatch:
    stripe_starts = np.flatnonzero(np.diff(counters // span, prepend=-1))
    return pa.record_batch(
        {
            "source": np.full(len(stripe_starts), source, np.int64),
            "stripe": counters[stripe_starts] // span,
            "counters": pa.array(
                map(_encode_counters, np.split(counters, stripe_starts)[1:]),
                pa.binary(),
            ),
        }
    )


def _encode_counters(counters: np.ndarray) -> bytes:
    return arrays.pack_integers(np.diff(counters, prepend=0), width=8)


def _decode_counters(stripes: pa.Table) -> list[np.ndarray]:
    return [
        arrays.unpack_integers(deltas, 8).cumsum()
        for deltas in stripes["counters"].to_pylist()
    ]
