"""Arrow and NumPy helpers for processing data within a Spark task."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

BLOCK_BYTES = 8 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 256
MAX_REMEMBERED_WORDS = 2_000_000

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_PLAIN_BYTES = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


class CachedWordEncoder:
    """Encodes words as token id lists with ``encode_fn``, caching the result per distinct word.

    The cache is cleared once it exceeds ``MAX_REMEMBERED_WORDS``. This bounds memory usage at the
    cost of recomputation and does not affect results.
    """

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray]):
        self._spell = encode_fn
        self._forget()

    def __call__(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        self._words = encoded.dictionary
        self._spellings = pa.concat_arrays(
            [self._spellings, self._spell(self._words[num_cached:])]
        )
        return self._spellings.take(encoded.indices[num_cached:])

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._spellings = pa.array([], pa.list_(pa.int32()))


def release_memory() -> None:
    """Release unused Arrow memory so that idle Spark workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(partition_fn: Callable, **kwargs: object) -> Callable:
    """Wrap ``partition_fn`` to release memory after each output batch and on completion."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in partition_fn(batches, **kwargs):
            yield result
            del result
            release_memory()
        release_memory()

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices with a total cost of at most ``budget``. An oversized element gets its own."""
    offsets, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than ``np.unique`` for integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def pack_integers(values: np.ndarray, width: int = 4) -> bytes:
    """Byte-shuffle and compress ``width``-byte integers. Works best when most values are small."""
    planes = values.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack_integers(packed: bytes, width: int = 4) -> np.ndarray:
    """Decompress integers packed by ``pack_integers``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(width, -1)
    return np.stack(planes, axis=1).view(f"<i{width}").ravel()


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Split ``values`` into lists at ``offsets``, or wrap them in a single list by default."""
    list_offsets = [0, len(values)] if offsets is None else offsets
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into ``(values, offsets)``, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into ``(bytes, offsets)``, treating null strings as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Rebuild an array from ``flatten_bytes`` output. ``kind`` is Arrow's string or binary type."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def estimate_text_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Estimate the size of each text in bytes, including per-row overhead."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES


def iter_text_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``block_bytes`` without splitting individual texts."""
    return (
        texts[chunk]
        for chunk in slice_by_budget(estimate_text_sizes(texts), block_bytes)
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks with about ``block_bytes`` in ``column``, preserving order."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        *full_chunks, remainder = slice_by_budget(
            estimate_text_sizes(table[column]), block_bytes
        )
        yield from (
            pa.concat_batches(table[chunk].to_batches()) for chunk in full_chunks
        )
        pending = table[remainder].to_batches()
    if pending:
        yield pa.concat_batches(pending)


def split_on_whitespace(
    texts: pa.Array, unicode_spaces: bool = False
) -> TokenizedTexts:
    """Split texts on ASCII whitespace, or on all Unicode whitespace if ``unicode_spaces`` is set."""
    split = pc.utf8_split_whitespace if unicode_spaces else pc.ascii_split_whitespace
    tokens = split(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find the start offsets of ASCII-whitespace-delimited words in ``flatten_bytes`` output."""
    space_mask = is_space(data)
    follows_boundary = np.append(True, space_mask)
    follows_boundary[offsets] = True
    return np.flatnonzero(follows_boundary[:-1] & ~space_mask)


def split_alphanumeric_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and tokenise into runs of ASCII letters, digits and non-ASCII characters."""
    data, offsets = flatten_bytes(texts)
    return split_on_whitespace(
        unflatten_bytes(data.tobytes().translate(_PLAIN_BYTES), offsets, pa.string())
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def spelled_out(
    ids_by_code: pa.ListArray, codes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Expand each word code into its token ids, returning one list per text."""
    ids, word_offsets = flatten_lists(ids_by_code.take(codes))
    return to_list_array(ids, word_offsets[offsets])
