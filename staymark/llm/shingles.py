"""Task-local word shingling, MinHash signatures and exact Jaccard similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymark.llm import arrays

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = np.uint64(48)
_MATRIX_CELLS = 8_000_000


def split_shingle_words(texts: pa.Array) -> arrays.TokenizedTexts:
    """Lowercase the texts and split them on whitespace."""
    return arrays.split_on_whitespace(pc.utf8_lower(texts), unicode_spaces=True)


def count_shingles(words: arrays.TokenizedTexts, size: int) -> np.ndarray:
    """Count the shingles per text. A text with 1 to ``size`` words has exactly one."""
    return np.maximum(words.counts - size + 1, words.counts > 0)


def hash_shingles(words: arrays.TokenizedTexts, size: int) -> np.ndarray:
    """Return a flat array with the 64-bit hash of every shingle of every text."""
    word_hashes = np.append(arrays.hash_words(words.vocabulary), np.uint64(0))
    hashes = np.uint64(0)
    for codes in _shingle_columns(words, size):
        hashes = arrays.splitmix64(hashes + word_hashes[codes])
    return hashes


def compute_minhashes(
    hashes: np.ndarray, set_sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute ``num_bins`` MinHash values per set from the sets' concatenated element hashes.

    Uses fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017). Each round assigns every
    element to one bin, and only sets that still have an empty bin are rehashed in the next round.
    Two sets match in a bin with probability equal to their Jaccard similarity. Concentration is
    comparable to that of independent permutations, at a fraction of the cost.
    """
    signatures = np.full((len(set_sizes), num_bins), _EMPTY)
    active_sets = np.flatnonzero(set_sizes)
    starts = arrays.lengths_to_offsets(set_sizes)
    for round_index, seed in enumerate(
        arrays.splitmix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(active_sets):
            break
        round_hashes = arrays.splitmix64(
            hashes[arrays.concat_ranges(starts[active_sets], set_sizes[active_sets])]
            ^ seed
        )
        bin_indices = round_hashes.astype(np.uint32).astype(np.int64) * num_bins >> 32
        flat_indices = np.repeat(active_sets * num_bins, set_sizes[active_sets])
        flat_indices += (
            bin_indices if round_index < num_bins else round_index - num_bins
        )
        values = np.uint64(round_index) << _VALUE_BITS | round_hashes >> (
            np.uint64(64) - _VALUE_BITS
        )
        np.minimum.at(signatures.ravel(), flat_indices, values)
        active_sets = active_sets[(signatures[active_sets] == _EMPTY).any(axis=1)]
    return signatures


def jaccard_matrix(
    texts: pa.Array, size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarity on unhashed shingles for all ``left``, ``right`` pairs."""
    words = split_shingle_words(texts)
    shingle_ids = np.int64(0)
    for codes in _shingle_columns(words, size):
        prefix_keys = pa.array(shingle_ids * (len(words.vocabulary) + 1) + codes)
        shingle_ids = (
            prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    text_indices = arrays.lengths_to_parent_indices(count_shingles(words, size))
    shingle_ids, text_indices = np.divmod(
        arrays.sorted_distinct(shingle_ids * len(texts) + text_indices), len(texts)
    )
    set_sizes = np.bincount(text_indices, minlength=len(texts))

    is_shared = np.bincount(shingle_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[shingle_ids]
    text_indices = text_indices[is_shared[shingle_ids]]
    columns = columns[is_shared[shingle_ids]]
    intersection_sizes = np.zeros((len(left), len(right)))
    chunk_width = max(_MATRIX_CELLS // len(texts), 1)
    for start in range(0, num_shared := int(is_shared.sum()), chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(texts), min(chunk_width, num_shared - start)), np.float32
        )
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / np.maximum(
        set_sizes[left, None] + set_sizes[right] - intersection_sizes, 1
    )


def _shingle_columns(words: arrays.TokenizedTexts, size: int) -> Iterator[np.ndarray]:
    """Yield the word codes at each shingle position, padded with an out-of-vocabulary code."""
    counts = count_shingles(words, size)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    shingle_offsets = arrays.lengths_to_offsets(counts)[:-1]
    for position in range(size):
        codes = words.codes.take(starts + position, mode="clip")
        codes[shingle_offsets[(counts > 0) & (words.counts <= position)]] = len(
            words.vocabulary
        )
        yield codes
