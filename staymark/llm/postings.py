"""Build positional inverted index segments and search them by postings list intersection."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymark.llm import arrays

SEGMENT_SCHEMA = (
    "word_counts array<long>, terms array<string>, frequencies binary, postings binary"
)
_CANDIDATES_PER_BATCH = 1_000_000
_NO_TERM = -1
_POSITION_BITS = 32


class Phrases(NamedTuple):
    """Query phrases. Each row of ``terms`` holds indices into ``vocabulary``, padded with -1."""

    vocabulary: pa.Array
    terms: np.ndarray
    items: np.ndarray


def extract_windows(texts: pa.Array, size: int) -> Phrases:
    """Return the distinct windows of ``size`` words in each text.

    A shorter text with at least one word produces a single padded window.
    """
    words = arrays.split_alphanumeric_words(texts)
    window_counts = np.maximum(words.counts - size + 1, words.counts > 0)
    items = arrays.lengths_to_parent_indices(window_counts)
    positions = arrays.concat_ranges(words.offsets[:-1], window_counts)[
        :, None
    ] + np.arange(size)
    in_bounds = positions < words.offsets[items + 1, None]
    terms = np.where(in_bounds, words.codes.take(positions, mode="clip"), _NO_TERM)
    distinct = np.unique(np.column_stack([items, terms]), axis=0)
    return Phrases(words.vocabulary, distinct[:, 1:], distinct[:, 0])


def build_inverted_index(texts: pa.Array) -> dict[str, pa.Array]:
    """Build the columns of one index segment, with word positions numbered across all texts."""
    words = arrays.split_alphanumeric_words(texts)
    keys = np.sort(
        words.codes.astype(np.int64) << _POSITION_BITS | np.arange(len(words.codes))
    )
    frequencies = np.bincount(words.codes, minlength=len(words.vocabulary))
    return {
        "word_counts": arrays.to_list_array(words.counts),
        "terms": arrays.to_list_array(words.vocabulary),
        "frequencies": pa.array([arrays.pack_integers(frequencies)]),
        "postings": pa.array(
            [arrays.pack_integers(np.diff(keys.astype(np.int32), prepend=0))]
        ),
    }


class Segment:
    """A searchable segment decoded from one row of the index."""

    def __init__(self, row: pa.RecordBatch):
        self._doc_starts = arrays.lengths_to_offsets(
            row["word_counts"].flatten().to_numpy()
        )
        self._terms = row["terms"].flatten()
        self._frequencies = arrays.unpack_integers(row["frequencies"][0].as_py())
        self._list_starts = arrays.lengths_to_offsets(self._frequencies)
        self._positions = np.cumsum(arrays.unpack_integers(row["postings"][0].as_py()))
        keys = (
            arrays.lengths_to_parent_indices(self._frequencies) << _POSITION_BITS
            | self._positions
        )
        self._keys = np.append(keys, (len(self._terms) + 1) << _POSITION_BITS)

    def search(self, phrases: Phrases, slop: int) -> dict[str, np.ndarray]:
        """Find in-order phrase matches with at most ``slop`` intervening words.

        Overlapping matches of the same item are merged into spans, separately for exact and inexact
        matches. Returns ``item``, ``exact``, ``doc``, and the word positions ``start`` and ``end``.
        """
        matches = [
            _merge_overlapping_spans(spans)
            for spans in self._occurrences(phrases, slop)
        ]
        group_key, start, end = _merge_overlapping_spans(
            np.concatenate([np.empty((0, 3), np.int64), *matches])
        ).T
        doc = np.searchsorted(self._doc_starts, start, "right") - 1
        start = start - self._doc_starts[doc]
        end = end - self._doc_starts[doc]
        return {
            "item": group_key // 2,
            "doc": doc,
            "start": start,
            "end": end,
            "exact": group_key % 2 == 1,
        }

    def _occurrences(self, phrases: Phrases, slop: int) -> Iterator[np.ndarray]:
        """Yield ``(2 * item + exact, start, end)`` rows, checking candidates in bounded batches."""
        segment_term_ids = (
            pc.index_in(phrases.vocabulary, self._terms).fill_null(_NO_TERM).to_numpy()
        )
        is_padding = phrases.terms == _NO_TERM
        terms = segment_term_ids[phrases.terms].astype(np.int64)
        has_all_terms = (is_padding | (terms != _NO_TERM)).all(axis=1)
        terms = np.where(is_padding, _NO_TERM, terms)[has_all_terms]
        items = phrases.items[has_all_terms]
        frequencies = np.where(
            terms == _NO_TERM, len(self._keys), self._frequencies[terms]
        )
        rarest_first = np.argsort(frequencies, axis=1)
        anchor_counts = frequencies.min(axis=1)

        for batch in arrays.slice_by_budget(anchor_counts, _CANDIDATES_PER_BATCH):
            phrase_ids = batch.start + arrays.lengths_to_parent_indices(
                anchor_counts[batch]
            )
            anchor_offsets = rarest_first[phrase_ids, 0]
            posting_indices = self._list_starts[
                terms[phrase_ids, anchor_offsets]
            ] + arrays.concat_ranges(0, anchor_counts[batch])
            for shift in range(slop + 1):
                start = self._positions[posting_indices] - anchor_offsets - shift
                phrase = phrase_ids[start >= 0]
                start = start[start >= 0]
                for term_offsets in rarest_first.T[1:]:
                    term = terms[phrase, term_offsets[phrase]]
                    expected_pos = start + term_offsets[phrase]
                    within_slop = (term == _NO_TERM) | (
                        self._next(term, expected_pos) <= expected_pos + slop
                    )
                    phrase = phrase[within_slop]
                    start = start[within_slop]
                yield self._confirmed(terms[phrase], items[phrase], start, slop)

    def _confirmed(
        self, terms: np.ndarray, items: np.ndarray, start: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return the candidates whose terms match in order, within ``slop`` and in one document."""
        end = start
        for term in terms.T:
            end = np.where(term == _NO_TERM, end, self._next(term, end) + 1)
        gaps = end - start - (terms != _NO_TERM).sum(axis=1)
        doc_end = self._doc_starts[np.searchsorted(self._doc_starts, start, "right")]
        is_match = (
            (self._next(terms[:, 0], start) == start)
            & (gaps <= slop)
            & (end <= doc_end)
        )
        return np.column_stack([2 * items + (gaps == 0), start, end])[is_match]

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after ``position``, or a past-the-end sentinel."""
        base = term << _POSITION_BITS
        next_position = self._keys[np.searchsorted(self._keys, base + position)] - base
        return np.minimum(next_position, len(self._keys))


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping ``(group_key, start, end)`` spans within each group."""
    if not len(spans):
        return spans
    group_key, start, end = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    base = group_key << _POSITION_BITS
    running_max_end = np.maximum.accumulate(base + end)
    first_indices = np.flatnonzero(
        np.append(True, (base + start)[1:] >= running_max_end[:-1])
    )
    return np.column_stack(
        [
            group_key[first_indices],
            start[first_indices],
            np.maximum.reduceat(end, first_indices),
        ]
    )
