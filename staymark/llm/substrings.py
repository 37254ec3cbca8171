"""Exact substring deduplication across documents, with a count-min sketch prefilter.

1. Texts are staged once in size-bounded blocks and are never shuffled.
2. Each block builds a sketch of its word windows, and the sketches are merged. The sketch never
   underestimates, so windows with an estimated count of one (the majority) are safely ruled out.
3. A second pass groups the remaining windows by 128-bit digest to find the first document that
   contains each. Pre-aggregation means even the most frequent passage is shuffled only once per
   block. With very many blocks, candidates are first resolved in size-bounded groups.
4. The positions of duplicate windows are cogrouped with their blocks, and the words are removed.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymark.llm import arrays, count_min
from staymark.llm.tables import stage_bucketed_table, select_texts

WINDOW_WORDS = 13
SKETCH_DEPTH = 2
# Prose has one window per six bytes, so two sketch rows give a false positive rate of about 0.5%.
COUNTERS_PER_BYTE = 2.0
BLOCK_BYTES = 4 << 20

_BLOCK_SCHEMA = "doc_ids array<long>, sizes binary, content binary, bytes long"
_CANDIDATE_SCHEMA = "high long, low long, source long, first_id long, places array<int>"
_RESULT_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start: long, end: long>>
"""
_MAX_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    depth: int = SKETCH_DEPTH,
    counters_per_byte: float = COUNTERS_PER_BYTE,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = count_min.FAN_IN,
) -> DataFrame:
    """Return ``(doc_id, text, n_words, n_removed, removed)`` per row, with deduplicated text.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are
    removed if the word is in a window of ``window_words`` that also occurs in a document with a
    smaller id. Windows are matched on the original input. ``removed`` lists the removed spans as
    ``(start, end)`` word positions, end exclusive. Sketch and block sizes affect only performance.

    Duplicates within a text, or between rows with the same id (including duplicate rows), are kept.
    Null ids sort last. Null texts are treated as empty, texts shorter than a window are unchanged,
    and long texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    blocks = store_blocks(docs, block_bytes)
    num_blocks, total_bytes = blocks.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()
    shape = count_min.SketchShape.of(
        depth, int(total_bytes * counters_per_byte) + 1, num_blocks, fan_in
    )

    candidates = resolve_candidates_in_groups(
        find_candidate_windows(blocks, window_words, shape), num_blocks, fan_in**2
    )
    repeats = _mark_confirmed_repeats(candidates).filter(F.isnull("first_id"))
    positions = repeats.select("source", F.explode("places").alias("place")).groupBy(
        "source"
    )
    positions_by_block = positions.agg(F.collect_list("place").alias("places")).groupBy(
        "source"
    )
    remove_repeats = partial(_remove_block_repeats, size=window_words)
    return (
        blocks.groupBy("source")
        .cogroup(positions_by_block)
        .applyInArrow(remove_repeats, _RESULT_SCHEMA)
    )


def store_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Stage whole texts in compressed blocks, bucketed by the block id ``source``."""

    def compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches, block_bytes):
            data, offsets = arrays.flatten_bytes(block["text"])
            yield pa.record_batch(
                {
                    "doc_ids": arrays.to_list_array(block["doc_id"]),
                    "sizes": [arrays.pack_integers(np.diff(offsets))],
                    "content": [zstandard.compress(data)],
                    "bytes": [len(data)],
                }
            )

    blocks = select_texts(docs).mapInArrow(
        arrays.with_memory_release(compress_blocks), _BLOCK_SCHEMA
    )
    return stage_bucketed_table(
        blocks.withColumn("source", F.monotonically_increasing_id()), "source"
    )


def find_candidate_windows(
    blocks: DataFrame, size: int, shape: count_min.SketchShape
) -> DataFrame:
    """Return one row per block and distinct window that the sketch flags as a possible duplicate.

    ``high`` and ``low`` are the digest halves, ``first_id`` is the block's smallest document id
    containing the window, and ``places`` holds the window's positions for that id. Positions for
    larger ids are confirmed duplicates, listed in one extra row per block with a null ``first_id``.
    """

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            _, hashes = _hash_windows(
                arrays.split_on_whitespace(_decompress_texts(row)), size
            )
            yield count_min.sketch(row["source"][0].as_py(), hashes, shape)

    sketches = blocks.mapInArrow(
        arrays.with_memory_release(build_sketches), count_min.STRIPE_SCHEMA
    )
    saturated_counters = count_min.find_saturated_counters(sketches, shape).groupBy(
        "source"
    )
    find_candidates = partial(_find_block_candidates, size=size, shape=shape)
    return (
        blocks.groupBy("source")
        .cogroup(saturated_counters)
        .applyInArrow(find_candidates, _CANDIDATE_SCHEMA)
    )


def resolve_candidates_in_groups(
    candidates: DataFrame, sources: int, team_size: int
) -> DataFrame:
    """Reduce the unresolved candidates to at most about ``team_size`` rows per window.

    Takes the output of ``find_candidate_windows``. An occurrence that is not the first in its group
    of blocks is a confirmed duplicate. Groups are resolved over as many levels as needed, so a
    passage that occurs in every block never overloads a single task.
    """
    num_groups = sources
    while (num_groups := math.ceil(num_groups / team_size)) > 1:
        candidates = _mark_confirmed_repeats(
            candidates,
            F.pmod(F.xxhash64("source", F.lit(num_groups)), F.lit(num_groups)),
        )
    return candidates


def _mark_confirmed_repeats(candidates: DataFrame, *group_keys: Column) -> DataFrame:
    """Mark rows without their window's smallest id as confirmed duplicates, rekeyed by block."""
    min_id = F.min("first_id").over(Window.partitionBy("high", "low", *group_keys))
    repeat_values = {
        "high": F.col("source"),
        "low": F.col("source"),
        "first_id": F.lit(None),
    }
    is_first = F.col("first_id") == F.col("earliest")
    updates = {
        name: F.when(is_first, F.col(name)).otherwise(value)
        for name, value in repeat_values.items()
    }
    return (
        candidates.withColumn("earliest", min_id).withColumns(updates).drop("earliest")
    )


def _decompress_texts(block: pa.Table | pa.RecordBatch) -> pa.Array:
    offsets = arrays.lengths_to_offsets(
        arrays.unpack_integers(block["sizes"][0].as_py())
    )
    return arrays.unflatten_bytes(
        zstandard.decompress(block["content"][0].as_py()), offsets, pa.string()
    )


def _hash_windows(
    words: arrays.TokenizedTexts, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's word position within the block and its hash for the sketch."""
    positions = arrays.concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - size + 1, 0)
    )
    hashes = arrays.hash_words(words.vocabulary)[words.codes]
    words_covered = 1
    while words_covered < size:
        step = min(words_covered, size - words_covered)
        hashes = arrays.splitmix64(hashes[:-step]) + hashes[step:]
        words_covered = words_covered + step
    return positions, hashes[positions]


def _compute_window_digests(
    words: arrays.TokenizedTexts, positions: np.ndarray, size: int
) -> pa.Array:
    delimited_words = pc.binary_join_element_wise(words.vocabulary, "", " ").take(
        words.codes
    )
    data, offsets = arrays.flatten_bytes(delimited_words)
    window_slices = map(slice, offsets[positions].data, offsets[positions + size].data)
    digests = map(
        xxhash.xxh3_128_digest, map(data.tobytes().__getitem__, window_slices)
    )
    return pa.array(digests, pa.binary(16), size=len(positions))


def _find_block_candidates(
    block: pa.Table, full: pa.Table, size: int, shape: count_min.SketchShape
) -> pa.Table:
    arrays.release_memory()
    block_id = block["source"][0].as_py()
    words = arrays.split_on_whitespace(_decompress_texts(block))
    positions, hashes = _hash_windows(words, size)
    positions = positions[count_min.find_candidate_duplicates(hashes, full, shape)]
    doc_ids = block["doc_ids"][0].values.fill_null(_MAX_ID).to_numpy()
    doc_ids = doc_ids[np.searchsorted(words.offsets, positions, "right") - 1]

    digests = _compute_window_digests(words, positions, size).dictionary_encode()
    window_ids = digests.indices.to_numpy()
    num_windows = len(digests.dictionary)
    first_ids = np.full(num_windows + 1, _MAX_ID)
    np.minimum.at(first_ids, window_ids, doc_ids)
    row_indices = np.where(doc_ids == first_ids[window_ids], window_ids, num_windows)
    positions_by_row = positions[np.argsort(row_indices, kind="stable")].astype(
        np.int32
    )
    row_sizes = np.bincount(row_indices, minlength=num_windows + 1)
    digest_halves = arrays.flatten_bytes(digests.dictionary)[0].view(np.int64)
    return pa.table(
        {
            "high": np.append(digest_halves[::2], block_id),
            "low": np.append(digest_halves[1::2], block_id),
            "source": np.full(num_windows + 1, block_id),
            "first_id": pa.array(
                first_ids, mask=np.arange(num_windows + 1) == num_windows
            ),
            "places": arrays.to_list_array(
                positions_by_row, arrays.lengths_to_offsets(row_sizes)
            ),
        }
    )


def _remove_block_repeats(block: pa.Table, repeats: pa.Table, size: int) -> pa.Table:
    arrays.release_memory()
    data, offsets = arrays.flatten_bytes(_decompress_texts(block))
    word_starts = arrays.find_word_starts(data, offsets)
    doc_word_offsets = np.searchsorted(word_starts, offsets)

    positions, _ = arrays.flatten_lists(repeats["places"].combine_chunks())
    window_ends = np.zeros(len(word_starts), np.int64)
    window_ends[positions] = positions + size
    is_removed = np.maximum.accumulate(window_ends) > np.arange(len(word_starts))
    removed_positions = np.flatnonzero(is_removed)
    doc = np.searchsorted(doc_word_offsets, removed_positions, "right") - 1

    # Add the document index so that adjacent spans in different documents are not merged.
    is_span_start, is_span_end = (
        np.diff(removed_positions + doc, **{side: -2}) != 1
        for side in ("prepend", "append")
    )
    start, end, doc = (
        removed_positions[is_span_start],
        removed_positions[is_span_end] + 1,
        doc[is_span_start],
    )
    spans = pa.StructArray.from_arrays(
        [start - doc_word_offsets[doc], end - doc_word_offsets[doc]], ["start", "end"]
    )
    span_offsets = np.searchsorted(doc, np.arange(len(offsets)))
    span_bytes = (
        np.minimum(np.append(word_starts, len(data))[end], offsets[doc + 1])
        - word_starts[start]
    )
    remaining_data = np.delete(
        data, arrays.concat_ranges(word_starts[start], span_bytes)
    )
    remaining_offsets = offsets - arrays.lengths_to_offsets(span_bytes)[span_offsets]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "text": arrays.unflatten_bytes(
                remaining_data, remaining_offsets, pa.string()
            ),
            "n_words": np.diff(doc_word_offsets),
            "n_removed": np.diff(np.searchsorted(removed_positions, doc_word_offsets)),
            "removed": arrays.to_list_array(spans, span_offsets),
        }
    )
