"""Word and character n-gram inputs for a text network, hashed into a shared embedding table.

Each word and each of its character n-grams hashes to a row, even if it was unseen during training.
There is no vocabulary to build, and the table size is independent of the data.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymark.llm import arrays

ROW_BITS = 18
GRAM_BYTES = (4, 6)

_BYTES_PER_BATCH = 20_000
_GRAM_MASKS = np.array([(1 << 8 * size) - 1 for size in GRAM_BYTES], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EmbeddingIndices(NamedTuple):
    """Embedding row indices for words and their n-grams; ``offsets`` delimits each word's n-grams."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Self:
        """Hash words and their n-grams, which start at a leading space and at each UTF-8 byte."""
        data, offsets = arrays.flatten_bytes(
            pc.binary_join_element_wise(" ", words, " " * 7, "")
        )
        n_starts = np.diff(offsets) - 7
        byte_windows = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
        ngrams = (
            byte_windows[arrays.concat_ranges(offsets[:-1], n_starts), None]
            & _GRAM_MASKS
        )
        offsets = arrays.lengths_to_offsets(n_starts * len(GRAM_BYTES))
        return cls(_rows(arrays.hash_words(words)), _rows(ngrams.ravel()), offsets)

    def vectors(self, embeddings: np.ndarray) -> np.ndarray:
        """Return each word's embedding plus the scaled sum of its n-gram embeddings."""
        ngram_sums = np.add.reduceat(
            embeddings.take(self.gram_rows, axis=0), self.offsets[:-1]
        )
        return embeddings.take(self.word_rows, axis=0) + ngram_sums * self._gram_share()

    def gradients(self, d_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through ``vectors``, returning the referenced row indices and their gradients."""
        d_ngrams = np.repeat(
            d_vectors * self._gram_share(), np.diff(self.offsets), axis=0
        )
        rows, inverse = np.unique(
            np.append(self.word_rows, self.gram_rows), return_inverse=True
        )
        return rows, scatter_add_rows(
            inverse, np.concatenate([d_vectors, d_ngrams]), len(rows)
        )

    def _gram_share(self) -> np.ndarray:
        return np.diff(self.offsets).astype(np.float32)[:, None] ** -0.5


def split_input_words(texts: pa.Array) -> arrays.TokenizedTexts:
    """Split texts into lowercase words, dropping ASCII punctuation."""
    words = arrays.split_alphanumeric_words(texts)
    lowered = pc.utf8_lower(words.vocabulary).dictionary_encode()
    return arrays.TokenizedTexts(
        lowered.dictionary, lowered.indices.to_numpy()[words.codes], words.offsets
    )


def embed_words(words: pa.Array, embeddings: np.ndarray) -> np.ndarray:
    """Return one vector per word, followed by a zero vector for sequence padding."""
    batches = arrays.slice_by_budget(
        pc.binary_length(words).to_numpy() + 1, _BYTES_PER_BATCH
    )
    vectors = [
        EmbeddingIndices.of(words[batch]).vectors(embeddings) for batch in batches
    ]
    return np.concatenate([*vectors, np.zeros_like(embeddings[:1])])


def scatter_add_rows(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum the vectors in ``values`` by ``row_indices`` into a matrix with ``n_rows`` rows."""
    n_cols = values.shape[1]
    sums = np.zeros(n_rows * n_cols, values.dtype)
    np.add.at(
        sums,
        (row_indices[:, None] * n_cols + np.arange(n_cols)).ravel(),
        values.ravel(),
    )
    return sums.reshape(n_rows, n_cols)


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _ODD_MULTIPLIER >> np.uint64(64 - ROW_BITS)).view(np.int64)
