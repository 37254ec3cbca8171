"""Pack rows into *parcels*, one Spark row for many records, to shuffle between Arrow tasks.

Spark converts, hashes, writes and reads each shuffled row individually, which for narrow rows costs
several times as much as processing them. A parcel holds the rows of a size-bounded batch that share
a ``destination``. Each column is serialized as two binary fields: the concatenated values and their
sizes, where -1 marks a null. Numeric, temporal and string columns are supported.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from staymark.sources.workspace import materialize

# Pickle this module with the task closure, so executors only need NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PORTION_BYTES = 8 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Materialize a plan whose Arrow tasks receive narrow rows or a bounded volume of parcels.

    With a byte limit, Spark recomputes the batch size after every row, which is slower than
    appending the row. This thread's jobs therefore limit batches by row count only, unless the
    session sets its own byte limit.
    """
    sc = rows.sparkSession.sparkContext
    previous_limit = sc.getLocalProperty(BATCH_BYTES_SETTING)
    sc.setLocalProperty(BATCH_BYTES_SETTING, str(2**31 - 1))
    try:
        return materialize(rows)
    finally:
        sc.setLocalProperty(BATCH_BYTES_SETTING, previous_limit)


def parcel_schema(columns: int) -> str:
    """Return the parcel DDL schema for rows with the given number of columns."""
    return ", ".join(
        ["destination int, rows int", *[f"{n} binary" for n in _part_names(columns)]]
    )


def rebatch_by_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the input into non-empty batches of about ``PORTION_BYTES`` each."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= PORTION_BYTES:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, buffered_bytes = [], 0
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def to_parcels(rows: pa.RecordBatch, destination: np.ndarray) -> pa.RecordBatch:
    """Serialize rows into one parcel per ``destination``, a non-negative integer for each row."""
    order = destination.astype(np.min_scalar_type(destination.max())).argsort(
        kind="stable"
    )
    destination = destination.take(order).astype(np.int32)
    bounds = np.append(np.flatnonzero(np.diff(destination, prepend=-1)), len(order))
    parts = [
        part
        for column in rows.take(order).columns
        for part in _serialize_column(column, bounds)
    ]
    header = [
        pa.array(destination[bounds[:-1]]),
        pa.array(np.diff(bounds).astype(np.int32)),
    ]
    return pa.record_batch(
        header + parts, ["destination", "rows", *_part_names(rows.num_columns)]
    )


def from_parcels(
    parcels: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Deserialize batches of parcels into record batches with the original ``schema``."""
    for batch in filter(len, parcels):
        buffers = [
            get_bytes_and_offsets(batch[name])[0] for name in _part_names(len(schema))
        ]
        columns = map(_deserialize_column, schema.types, buffers[::2], buffers[1::2])
        yield pa.record_batch(list(columns), schema.names)


def get_bytes_and_offsets(column: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary column."""
    column = column.cast(pa.large_binary())
    _, ends, content = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, 8 * column.offset)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def _part_names(columns: int) -> list[str]:
    return [f"{part}_{i}" for i in range(columns) for part in ("values", "sizes")]


def _is_text(kind: pa.DataType) -> bool:
    return pa.types.is_string(kind) or pa.types.is_large_string(kind)


def _serialize_column(
    column: pa.Array, bounds: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    if _is_text(column.type):
        values, offsets = get_bytes_and_offsets(column)
        sizes = np.diff(offsets).astype(np.int32)
        ends = offsets[bounds]
    else:
        values = column.buffers()[1]
        width = column.type.byte_width
        sizes = np.full(len(column), width, np.int8)
        ends = (bounds + column.offset) * width
    if column.null_count:
        sizes[column.is_null().to_numpy(zero_copy_only=False)] = -1
    return _split_buffer(values, ends), _split_buffer(
        pa.py_buffer(sizes), bounds * sizes.itemsize
    )


def _deserialize_column(
    kind: pa.DataType, values: pa.Buffer, sizes: pa.Buffer
) -> pa.Array:
    sizes = np.frombuffer(sizes, np.int32 if _is_text(kind) else np.int8)
    buffers = [pa.py_buffer(np.packbits(sizes >= 0, bitorder="little")), values]
    if _is_text(kind):
        offsets = np.zeros(
            len(sizes) + 1, np.int32 if kind == pa.string() else np.int64
        )
        np.cumsum(sizes.clip(0), out=offsets[1:])
        buffers.insert(1, pa.py_buffer(offsets))
    return pa.Array.from_buffers(kind, len(sizes), buffers)


def _split_buffer(content: pa.Buffer, ends: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), content]
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, buffers).cast(
        pa.binary()
    )
