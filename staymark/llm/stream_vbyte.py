"""Stream VByte (Lemire, Kurz and Rupp, 2018): byte-aligned integers with separate control bytes.

Each unsigned 32-bit integer takes one to four little-endian data bytes. Its length minus one takes
two bits of a control byte, least significant bits first. Since lengths are stored separately,
decoding needs one table lookup per control byte and a single gather, with no per-integer branching.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables for all 256 control bytes: the lengths, offsets and value masks of four integers.
_LENGTHS = ((np.arange(256)[:, None] >> _SHIFTS) & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_GROUP_LENGTHS = _LENGTHS.sum(axis=1)
# For each length code, a mask selecting which of an integer's four bytes to write.
_WRITE_MASKS = np.tri(4, dtype=bool).view(np.uint32).ravel()


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` and return the control bytes and the data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        length_codes[: len(values)] += values >= limit
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    data = values.view(np.uint8).compress(
        _WRITE_MASKS.take(length_codes[: len(values)]).view(bool)
    )
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first ``count`` integers of a stream."""
    keys = np.frombuffer(control, np.uint8)
    group_lengths = _GROUP_LENGTHS.take(keys)
    starts = (
        _STARTS.take(keys, axis=0) + (np.cumsum(group_lengths) - group_lengths)[:, None]
    )
    words = np.ndarray(len(data), "<u4", bytes(data) + bytes(3), strides=1)
    return (
        words.take(starts.ravel()[:count]) & _MASKS.take(keys, axis=0).ravel()[:count]
    )
