"""Compact binary token files: frequency-ranked ids encoded with Stream VByte.

Ids are replaced by their corpus-wide frequency rank, so the 256 most frequent tokens take one data
byte each. An output folder contains:

- ``ranks``: a Parquet table ``(rank, token_id, uses)``;
- ``tokens/part-N.svb``: the documents in ascending ``doc_id`` order, grouped into frames;
- ``frames``: a Parquet manifest ``(file, offset, size, n_tokens, start)``, written last. Readers
  locate frames through it, so they never see the output of an incomplete write.

Frame layout (little-endian): the magic bytes ``SVB1``; the document count, data byte count and
CRC-32 of the body (uint32 each); per-document arrays of ids (int64), null flags (one byte) and
token counts (uint32); the control bytes; the data bytes.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staymark.llm import arrays, stream_vbyte
from staymark.llm.raw_files import new_file, read_range
from staymark.llm.tables import distribute_work, stage_table, select_texts
from staymark.llm.tokenising import TextEncoder
from staymark.operators.frames import small_table
from staymark.operators.running import running_totals
from staymark.sources.folders import Folder

FRAME_BYTES = 4 << 20
_FRAMES_PER_TASK = 8
_FRAME_SCHEMA = "file string, offset long, size long, n_tokens long"
_MAGIC = b"SVB1"
_HEADER = "<4sIII"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    frame_bytes: int = FRAME_BYTES,
) -> None:
    """Tokenise each text in full, append ``end_id``, and write the ids to a new ``folder``.

    A null or empty text is encoded as just the end id. Rows with duplicate ids are all written,
    ordered by a hash of their tokens, and null ids sort last. Frequency ties are broken by token id.
    Other columns are ignored, and empty input produces a folder that reads back as empty.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    folder = Folder(spark, folder).uri
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_type = np.min_scalar_type(vocab_size - 1)

    tokenise = arrays.with_memory_release(
        _tokenise, definition=definition, end_id=end_id, id_type=id_type
    )
    tokenised = select_texts(docs).mapInArrow(tokenise, "doc_id long, ids binary")
    tie_breakers = {
        "content": F.xxhash64("ids"),
        "copy": F.monotonically_increasing_id(),
    }
    tokenised = stage_table(tokenised.withColumns(tie_breakers))

    frequencies = _count_token_frequencies(tokenised, id_type, vocab_size)
    ids_by_rank = np.argsort(-frequencies, kind="stable")
    rank_rows = zip(
        range(vocab_size),
        ids_by_rank.tolist(),
        frequencies[ids_by_rank].tolist(),
        strict=True,
    )
    ranks = small_table(spark, rank_rows, "rank int, token_id int, uses long")
    ranks.coalesce(1).write.parquet(f"{folder}/ranks")

    sort_keys = [F.asc_nulls_last("doc_id"), *tie_breakers]
    sorted_docs = tokenised.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    rank_of = np.argsort(ids_by_rank).astype(np.uint32)
    write_partition = arrays.with_memory_release(
        _write_file, folder=folder, rank_of=rank_of, id_type=id_type, size=frame_bytes
    )
    frames = stage_table(sorted_docs.mapInArrow(write_partition, _FRAME_SCHEMA))
    totals = running_totals(frames, ["file", "offset"], {"end": F.col("n_tokens")})
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    totals.select(*frames.columns, start).write.parquet(f"{folder}/frames")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return ``(doc_id, start, ids)`` per document, where ``start`` is its global token offset.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers, which is
    much faster to transfer to the JVM. A frame with a checksum mismatch raises an error.
    """
    folder = Folder(spark, folder).uri
    ids_by_rank = (
        spark.read.parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
    )

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in chain.from_iterable(batch.to_pylist() for batch in batches):
            content = read_range(
                f"{folder}/{frame['file']}", frame["offset"], frame["size"]
            )
            doc_ids, counts, ranks = _parse_frame(content)
            values = ids_by_rank.take(ranks)
            offsets = arrays.lengths_to_offsets(counts)
            if packed:
                ids = arrays.unflatten_bytes(
                    values.astype("<u4"), 4 * offsets, pa.binary()
                )
            else:
                ids = arrays.to_list_array(values, offsets)
            starts = frame["start"] + offsets[:-1]
            yield pa.record_batch({"doc_id": doc_ids, "start": starts, "ids": ids})

    frames = distribute_work(spark.read.parquet(f"{folder}/frames"), _FRAMES_PER_TASK)
    id_type = "binary" if packed else "array<int>"
    return frames.mapInArrow(read_frames, f"doc_id long, start long, ids {id_type}")


def _tokenise(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for block in arrays.iter_text_blocks(batches):
        encoder = encoder or TextEncoder(definition, end_id)
        ids, counts = encoder.encode(block["text"])
        offsets = arrays.lengths_to_offsets(counts) * id_type.itemsize
        packed_ids = arrays.unflatten_bytes(ids.astype(id_type), offsets, pa.binary())
        yield pa.record_batch({"doc_id": block["doc_id"], "ids": packed_ids})


def _count_token_frequencies(
    tokenised: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count each token id across the corpus, collecting at most ``vocab_size`` rows to the driver."""

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in chain.from_iterable(
            arrays.iter_text_slices(batch["ids"]) for batch in batches
        ):
            counts += np.bincount(
                arrays.flatten_bytes(chunk)[0].view(id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = tokenised.select("ids").mapInArrow(
        count_partition_tokens, "token_id long, uses long"
    )
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals["token_id"].to_numpy()] = totals["uses"].to_numpy()
    return frequencies


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    rank_of: np.ndarray,
    id_type: np.dtype,
    size: int,
) -> Iterator[pa.RecordBatch]:
    blocks = arrays.iter_text_blocks(batches, size, column="ids")
    if (first_block := next(blocks, None)) is None:
        return
    file_name = f"tokens/part-{TaskContext.get().partitionId():08}.svb"
    frames = []
    offset = 0
    with new_file(f"{folder}/{file_name}") as file:
        for block in chain([first_block], blocks):
            data, offsets = arrays.flatten_bytes(block["ids"])
            ranks = rank_of.take(data.view(id_type))
            frame = _serialise_frame(
                block["doc_id"], np.diff(offsets) // id_type.itemsize, ranks
            )
            file.write(frame)
            frames.append(
                dict(
                    file=file_name, offset=offset, size=len(frame), n_tokens=len(ranks)
                )
            )
            offset += len(frame)
    yield pa.RecordBatch.from_pylist(frames)


def _serialise_frame(doc_ids: pa.Array, counts: np.ndarray, ranks: np.ndarray) -> bytes:
    control, data = stream_vbyte.encode(ranks)
    ids = doc_ids.fill_null(0).to_numpy().astype("<i8")
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    body = b"".join(
        [
            ids.tobytes(),
            null_mask.tobytes(),
            counts.astype("<u4").tobytes(),
            control,
            data,
        ]
    )
    return struct.pack(_HEADER, _MAGIC, len(ids), len(data), zlib.crc32(body)) + body


def _parse_frame(frame: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    magic, n_docs, data_size, checksum = struct.unpack_from(_HEADER, frame)
    body = memoryview(frame)[struct.calcsize(_HEADER) :]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("found a damaged frame in a token file")
    doc_ids = pa.array(
        np.frombuffer(body, "<i8", n_docs),
        mask=np.frombuffer(body, bool, n_docs, 8 * n_docs),
    )
    counts = np.frombuffer(body, "<u4", n_docs, 9 * n_docs)
    control = body[13 * n_docs : -data_size]
    data = body[-data_size:]
    return doc_ids, counts, stream_vbyte.decode(control, data, int(counts.sum()))
