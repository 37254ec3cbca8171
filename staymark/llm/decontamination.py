"""Benchmark decontamination with a distributed positional inverted index.

The index stores the position of every word in the corpus. It is partitioned by document into
segments of bounded size, so the postings of a common word are spread over all tasks and are never
shuffled. Once built, it can be searched for any number of benchmarks without rereading the texts.

For each window of a benchmark item, the search starts from the postings of its rarest term in the
segment and intersects them with the offset-adjusted postings of the other terms, rarest first.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.llm import arrays, postings
from staymark.llm.raw_files import iter_parquet_rows
from staymark.llm.sifting import without
from staymark.llm.tables import doc_key, stage_table, select_texts
from staymark.operators.frames import alias_columns
from staymark.operators.running import running_totals

WINDOW_WORDS = 10
QUERY_BLOCK_BYTES = 2 << 20


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = arrays.BLOCK_BYTES
) -> DataFrame:
    """Index every text in full and write the segments to ``path`` or the shared staging directory.

    A null text has no words. Duplicate rows and null ids are indexed like any other row, extra
    columns are ignored, and empty input produces an empty index.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches, segment_bytes):
            id_columns = {
                name: arrays.to_list_array(block[name])
                for name in ("doc_id", "doc_key")
            }
            yield pa.record_batch(
                {**id_columns, **postings.build_inverted_index(block["text"])}
            )

    schema = f"doc_id array<long>, doc_key array<string>, {postings.SEGMENT_SCHEMA}"
    texts = select_texts(docs).withColumn("doc_key", doc_key())
    segments = texts.mapInArrow(arrays.with_memory_release(build_segments), schema)
    return stage_table(
        segments.withColumn("segment", F.monotonically_increasing_id()), path
    )


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    query_block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find the spans of indexed documents that match windows of ``benchmark (item_id, text)``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter;
    an item without words has no windows. A match is either exact or a proximity match: in order,
    with up to ``slop`` other words in between. An item's overlapping matches are merged into one
    row ``(segment, doc, doc_id, doc_key, item_id, start, end, exact)``, where ``start`` and ``end``
    are word positions and ``end`` is exclusive. Benchmark items are deduplicated.

    The windows are written to the shared staging directory, one block per ``query_block_bytes`` of
    items. The index is scanned once: a task decodes a segment, then searches it for each block.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"""
        segment long, doc_id long, doc_key string, item_id {id_type},
        doc long, start long, end long, exact boolean
    """
    files = _build_query_blocks(benchmark, window_words, query_block_bytes).inputFiles()
    search = arrays.with_memory_release(
        _search, files=files, window_words=window_words, slop=slop
    )
    return stage_table(index.mapInArrow(search, schema))


def compute_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, contaminated, n_near)`` for every indexed row.

    ``n_hit`` counts the words covered by exact matches, and ``n_near`` those covered by any match.
    ``item_ids`` lists the items that match exactly, excluding null ids.
    """
    doc_entries = F.posexplode(F.arrays_zip("doc_id", "word_counts")).alias(
        "doc", "entry"
    )
    docs = index.select("segment", doc_entries)
    span = F.struct("start", "end")
    is_exact = F.col("exact")
    match_stats = matches.groupBy("segment", "doc").agg(
        *alias_columns(
            n_hit=_count_covered_positions(F.collect_set(F.when(is_exact, span))),
            n_near=_count_covered_positions(F.collect_set(span)),
            item_ids=F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))),
        )
    )
    joined = docs.join(match_stats, ["segment", "doc"], "left").fillna(
        0, ["n_hit", "n_near"]
    )
    return joined.select(
        "entry.doc_id",
        F.col("entry.word_counts").alias("n_words"),
        "n_hit",
        *alias_columns(
            item_ids=F.coalesce("item_ids", F.array()), contaminated=F.col("n_hit") > 0
        ),
        "n_near",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that have no entry in ``matches``."""
    return without(docs, matches.select("doc_key"), doc_key())


def _build_query_blocks(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Stage one row of windows per ``block_bytes`` of distinct items, or per oversized item."""

    def encode_windows(items: pa.Table) -> pa.Table:
        phrases = postings.extract_windows(items["text"].combine_chunks(), window_words)
        return pa.table(
            {
                "item_id": arrays.to_list_array(items["item_id"].combine_chunks()),
                "vocabulary": arrays.to_list_array(phrases.vocabulary),
                "terms": [arrays.pack_integers(phrases.terms.ravel())],
                "items": [arrays.pack_integers(phrases.items)],
            }
        )

    items = benchmark.select("item_id", F.col("text").cast("string")).dropna(
        subset="text"
    )
    items = items.distinct().withColumn("draw", F.xxhash64("item_id", "text"))
    with_offsets = running_totals(
        items, ["draw"], {"used": F.octet_length("text") + arrays.ROW_BYTES}
    )
    blocks = with_offsets.select(
        "item_id", "text", F.expr(f"used div {block_bytes} AS block")
    )
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id array<{id_type}>, vocabulary array<string>, terms binary, items binary"
    return stage_table(blocks.groupBy("block").applyInArrow(encode_windows, schema))


def _search(
    batches: Iterator[pa.RecordBatch],
    files: Sequence[str],
    window_words: int,
    slop: int,
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        segment = postings.Segment(row)
        for block in iter_parquet_rows(files):
            terms, items = (
                arrays.unpack_integers(block[name][0].as_py())
                for name in ("terms", "items")
            )
            vocabulary = block["vocabulary"].flatten()
            terms = terms.reshape(-1, window_words)
            matches = segment.search(postings.Phrases(vocabulary, terms, items), slop)
            yield pa.record_batch(
                {
                    "segment": pa.repeat(row["segment"][0], len(matches["doc"])),
                    "doc_id": row["doc_id"].flatten().take(matches["doc"]),
                    "doc_key": row["doc_key"].flatten().take(matches["doc"]),
                    "item_id": block["item_id"].flatten().take(matches.pop("item")),
                    **matches,
                }
            )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one ``(start, end)`` span."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            *alias_columns(reach=max_end, total=acc["total"] + newly_covered)
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.sort_array(spans),
        F.struct(*alias_columns(reach=zero, total=zero)),
        merge_span,
    ).total
