"""Count tokens per document in flat, unindexed token files by scanning for separators.

Files are split into blocks regardless of document boundaries, and each block is searched for the
end id in one vectorised comparison. A prefix sum over the blocks' separator counts numbers the
documents and joins each block to the nearest preceding block that ends a document, at any distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.llm import arrays
from staymark.llm.raw_files import read_range
from staymark.llm.tables import distribute_work, stage_table
from staymark.operators.frames import alias_columns
from staymark.operators.running import running_totals

BLOCK_TOKENS = 4_000_000
_BLOCKS_PER_TASK = 16
_SCAN_SCHEMA = (
    "path string, first long, ends array<long>, found long, last_end long, open boolean"
)


def count_tokens(
    spark: SparkSession,
    folder: str,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``(path, doc_no, start, n_tokens, terminated)`` for each document under ``folder``.

    Files contain only ids of the NumPy dtype ``id_type``. ``doc_no`` and ``start`` are zero-based
    within each file. ``n_tokens`` excludes the end id, so consecutive end ids delimit a document
    of 0 tokens. Ids after a file's last end id form a document with ``terminated`` set to false.
    Documents may span any number of blocks. Empty files and folders produce no rows; a file
    truncated in the middle of an id raises an error.
    """
    itemsize = np.dtype(id_type).itemsize
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    last_index = F.expr(f"(length - 1) div {itemsize}")
    block_starts = F.explode(
        F.sequence(F.lit(0), last_index, F.lit(block_tokens))
    ).alias("first")
    blocks = files.filter(F.col("length") > 0).select("path", "length", block_starts)
    scan = partial(
        _scan_blocks,
        end_id=end_id,
        id_type=np.dtype(id_type),
        block_tokens=block_tokens,
    )
    scanned = stage_table(
        distribute_work(blocks, _BLOCKS_PER_TASK).mapInArrow(scan, _SCAN_SCHEMA)
    )

    summaries = scanned.select("path", "first", "found", "last_end")
    totals = running_totals(
        summaries, ["first"], {"through": F.col("found")}, by=["path"]
    )
    totals = stage_table(totals.withColumn("before", F.col("through") - F.col("found")))
    previous_ends = totals.select(
        "path", *alias_columns(before=F.col("through"), carry=F.col("last_end"))
    )
    block_offsets = totals.select("path", "first", "before").join(
        previous_ends, ["path", "before"], "left"
    )

    starts = F.slice(
        F.array_prepend("ends", F.coalesce("carry", F.lit(0))), 1, F.size("ends")
    )
    spans = F.posexplode(
        F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
    )
    documents = scanned.join(block_offsets, ["path", "first"]).select(
        "path", "before", "found", "open", spans.alias("place", "span")
    )
    is_terminated = ~(F.col("open") & (F.col("place") == F.col("found") - 1))
    return documents.select(
        "path",
        *alias_columns(
            doc_no=F.col("before") + F.col("place"),
            start=F.col("span.start"),
            n_tokens=F.col("span.end")
            - F.col("span.start")
            - is_terminated.cast("long"),
            terminated=is_terminated,
        ),
    )


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], end_id: int, id_type: np.dtype, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block that ends a document, with the exclusive document end offsets."""
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = block["path"]
        block_start = block["first"]
        itemsize = id_type.itemsize
        if block["length"] % itemsize:
            raise ValueError(f"{path} stops in the middle of an id")
        remaining_tokens = block["length"] // itemsize - block_start
        content = read_range(
            path, block_start * itemsize, min(remaining_tokens, block_tokens) * itemsize
        )
        ids = np.frombuffer(content, id_type)
        ends = block_start + 1 + np.flatnonzero(ids == end_id)
        if is_unterminated := bool(
            remaining_tokens <= block_tokens and ids[-1] != end_id
        ):
            ends = np.append(ends, block_start + remaining_tokens)
        if len(ends):
            yield pa.record_batch(
                {
                    "path": [path],
                    "first": [block_start],
                    "ends": arrays.to_list_array(ends),
                    "found": [len(ends)],
                    "last_end": ends[-1:],
                    "open": [is_unterminated],
                }
            )
