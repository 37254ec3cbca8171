"""Byte-level BPE using a global shuffle of distinct words.

1. Split texts into pre-tokens (called words here) and dictionary-encode them per block of texts.
   Each block stores its distinct words and a *layout* with the word code at each position, so even
   the most frequent word is shuffled only once per block.
2. Hash-partition the words and shuffle them in compressed packets. All occurrences of a word reach
   the same task, which applies the BPE merges once and joins the token ids to every occurrence.
3. Shuffle the ids back to their blocks and reassemble the texts by position. Layouts are stored in
   a bucketed table and are never shuffled.

Decoding is a map-side join of ids to the token-byte table, whose size is bounded by the rank file.
"""

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymark.llm import arrays
from staymark.llm.splitting import RegexSplitter
from staymark.llm.tables import (
    get_shuffle_partitions,
    stage_bucketed_table,
    select_texts,
)

# The pre-tokenisation pattern that the public 50k rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_BYTES = 1 << 20
_PACKET_BATCH_BYTES = 4 << 20
_IDS_PER_BATCH = 500_000
_BLOCK_SCHEMA = """
    doc_ids array<long>, word_counts array<long>, layout binary, word_buckets binary,
    packets array<struct<bucket: int, lengths: binary, content: binary>>
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line."""
    with open(path, "rb") as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = arrays.BLOCK_BYTES,
) -> DataFrame:
    """Encode each row as ``(doc_id, ids)``, without special tokens.

    Null and empty texts have no ids, and texts are never truncated. Duplicate rows and rows with
    null ids are preserved, other columns are ignored, and empty input gives an empty result.
    """
    schema = "doc_id long, ids array<int>"
    return _map_encoded_blocks(
        docs, ranks, pattern, block_bytes, _reassemble_block, schema
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode the ``ids`` array into a binary ``decoded`` column.

    A null array decodes to empty bytes. A null or unknown id within an array raises an error.
    """
    token_bytes = _build_token_bytes_table(ranks)

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, token_bytes)

    return encoded.withColumn("decoded", decode_udf("ids"))


def round_trip(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = arrays.BLOCK_BYTES,
) -> DataFrame:
    """Encode and decode with one worker per task, returning ``(doc_id, ids, id_bytes, decoded)``.

    ``id_bytes`` holds the ids as little-endian unsigned 32-bit integers.
    """
    token_bytes = _build_token_bytes_table(ranks)

    def reassemble_and_decode(block: pa.Table, packets: pa.Table) -> pa.Table:
        encoded = _reassemble_block(block, packets)
        values, offsets = arrays.flatten_lists(ids := encoded["ids"].chunk(0))
        id_bytes = arrays.unflatten_bytes(
            np.asarray(values, "<i4"), 4 * offsets, pa.binary()
        )
        encoded = encoded.append_column("id_bytes", id_bytes)
        return encoded.append_column("decoded", _decode_ids(ids, token_bytes))

    schema = "doc_id long, ids array<int>, id_bytes binary, decoded binary"
    return _map_encoded_blocks(
        docs, ranks, pattern, block_bytes, reassemble_and_decode, schema
    )


def merge(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair (leftmost on ties)."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    end_by_start = {start: start + 1 for start in range(size)}
    start_by_end = {start + 1: start for start in range(size)}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int, middle: int, end: int) -> None:
        if (rank := ranks.get(word[start:end])) is not None:
            heapq.heappush(heap, (rank, start, middle, end))

    for start in range(size - 1):
        push_candidate(start, start + 1, start + 2)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle]
            end_by_start[start], start_by_end[end] = end, start
            if start > 0:
                push_candidate(start_by_end[start], start, end)
            if end < size:
                push_candidate(start, end, end_by_start[end])
    return [ranks[word[start:end]] for start, end in end_by_start.items()]


def _map_encoded_blocks(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str,
    block_bytes: int,
    block_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle and encode the words, then apply ``block_fn`` to each block and its id packets."""
    buckets = get_shuffle_partitions(docs.sparkSession)
    split_kwargs = {"block_bytes": block_bytes, "buckets": buckets}
    split_fn = arrays.with_memory_release(
        _split_blocks, splitter=RegexSplitter(pattern), **split_kwargs
    )
    blocks = select_texts(docs).mapInArrow(split_fn, _BLOCK_SCHEMA)
    blocks = stage_bucketed_table(
        blocks.withColumn("block", F.monotonically_increasing_id()), "block"
    )

    word_packets = blocks.select("block", F.inline("packets")).repartitionById(
        buckets, "bucket"
    )
    id_packets = word_packets.mapInArrow(
        arrays.with_memory_release(_encode_packets, ranks=ranks), word_packets.schema
    )

    cogrouped = (
        blocks.drop("packets").groupBy("block").cogroup(id_packets.groupBy("block"))
    )
    return cogrouped.applyInArrow(block_fn, schema)


def _split_blocks(
    batches: Iterator[pa.RecordBatch],
    splitter: RegexSplitter,
    block_bytes: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches, block_bytes):
        words = _pre_tokenize(block["text"], splitter)
        word_buckets = (
            arrays.hash_words(words.vocabulary) % np.uint64(buckets)
        ).astype(np.int32)
        words_by_bucket = words.vocabulary.take(np.argsort(word_buckets, kind="stable"))
        data, offsets = arrays.flatten_bytes(words_by_bucket)
        bucket_ids, sizes = np.unique(word_buckets, return_counts=True)
        packet_bounds = [
            offsets[start : stop + 1]
            for start, stop in pairwise(arrays.lengths_to_offsets(sizes))
        ]
        packets = {
            "bucket": bucket_ids,
            "lengths": _to_binary_array(
                [arrays.pack_integers(np.diff(bounds)) for bounds in packet_bounds]
            ),
            "content": _to_binary_array(
                [
                    zstandard.compress(data[bounds[0] : bounds[-1]], 1)
                    for bounds in packet_bounds
                ]
            ),
        }
        yield pa.record_batch(
            {
                "doc_ids": arrays.to_list_array(block["doc_id"]),
                "word_counts": arrays.to_list_array(words.counts),
                "layout": _to_binary_array([arrays.pack_integers(words.codes)]),
                "word_buckets": _to_binary_array([arrays.pack_integers(word_buckets)]),
                "packets": arrays.to_list_array(
                    pa.record_batch(packets).to_struct_array()
                ),
            }
        )


def _pre_tokenize(texts: pa.Array, splitter: RegexSplitter) -> arrays.TokenizedTexts:
    """Split texts into words, assigning codes by descending frequency to compress the layout."""
    counts, word_chunks = [], []
    for text_slice in arrays.iter_text_slices(texts, _SPLIT_BYTES):
        word_lists = splitter(text_slice)
        counts += map(len, word_lists)
        word_chunks.append(pa.array(list(chain.from_iterable(word_lists)), pa.string()))
    words = pa.concat_arrays(word_chunks).dictionary_encode()
    codes = words.indices.to_numpy()
    order = np.argsort(-np.bincount(codes), kind="stable")
    recoded = np.argsort(order).astype(np.int32)[codes]
    return arrays.TokenizedTexts(
        words.dictionary.take(order), recoded, arrays.lengths_to_offsets(counts)
    )


def _encode_packets(
    batches: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Encode each packet of words as a packet of token ids, preserving order."""

    def encode_words(words: pa.Array) -> pa.ListArray:
        ids = (
            merge(word.encode(), ranks) for word in words.to_numpy(zero_copy_only=False)
        )
        return pa.array(ids, pa.list_(pa.int32()))

    encoder = arrays.CachedWordEncoder(encode_words)
    for batch in batches:
        for chunk in arrays.slice_by_budget(
            arrays.estimate_text_sizes(batch["content"]), _PACKET_BATCH_BYTES
        ):
            packets = batch[chunk].to_pydict()
            lengths = [arrays.unpack_integers(packed) for packed in packets["lengths"]]
            data = b"".join(map(zstandard.decompress, packets["content"]))
            words = arrays.unflatten_bytes(
                data, arrays.lengths_to_offsets(np.concatenate(lengths)), pa.string()
            )
            ids, offsets = arrays.flatten_lists(encoder(words))
            packet_offsets = arrays.lengths_to_offsets(
                [len(word_lengths) for word_lengths in lengths]
            )
            packet_bounds = [
                offsets[start : stop + 1] for start, stop in pairwise(packet_offsets)
            ]
            packets["lengths"] = [
                arrays.pack_integers(np.diff(bounds)) for bounds in packet_bounds
            ]
            packets["content"] = [
                arrays.pack_integers(ids[bounds[0] : bounds[-1]])
                for bounds in packet_bounds
            ]
            yield pa.record_batch(packets, schema=batch.schema)


def _reassemble_block(block: pa.Table, packets: pa.Table) -> pa.Table:
    def unpack_column(column: pa.ChunkedArray) -> np.ndarray:
        chunks = map(arrays.unpack_integers, column.to_pylist())
        return np.concatenate([np.empty(0, np.int32), *chunks])

    packets = packets.sort_by("bucket")
    word_offsets = arrays.lengths_to_offsets(unpack_column(packets["lengths"]))
    ids_by_bucket = arrays.to_list_array(
        unpack_column(packets["content"]), word_offsets
    )
    ids_by_code = ids_by_bucket.take(
        np.argsort(np.argsort(unpack_column(block["word_buckets"]), kind="stable"))
    )
    text_offsets = arrays.lengths_to_offsets(block["word_counts"][0].values.to_numpy())
    ids = arrays.spelled_out(ids_by_code, unpack_column(block["layout"]), text_offsets)
    arrays.release_memory()
    return pa.table({"doc_id": block["doc_ids"][0].values, "ids": ids})


def _build_token_bytes_table(ranks: Mapping[bytes, int]) -> pa.RecordBatch:
    return pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )


def _decode_ids(ids: pa.Array, token_bytes: pa.RecordBatch) -> pa.Array:
    """Look up each list's ids in the token-byte table and concatenate their bytes."""
    texts = []
    for chunk in arrays.slice_by_budget(
        pc.list_value_length(ids).fill_null(0).to_numpy(), _IDS_PER_BATCH
    ):
        values, text_offsets = arrays.flatten_lists(ids[chunk])
        token_indices = pc.index_in(values, token_bytes["id"])
        if token_indices.null_count:
            raise ValueError("found an id that is not in the rank file")
        data, offsets = arrays.flatten_bytes(token_bytes["bytes"].take(token_indices))
        texts.append(arrays.unflatten_bytes(data, offsets[text_offsets], pa.binary()))
    return pa.concat_arrays(texts)


def _to_binary_array(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())
