"""A self-join on the Jaccard similarity of word n-gram sets, using MinHash LSH banding.

1. Texts with identical shingle sets are deduplicated into one point, which gets one hash per band.
2. Points are shuffled by band hash; those that share a bucket are candidates.
3. Candidate pairs are never materialised. Each point is grouped by the smallest node id in any of
   its shared buckets, and groups are split into chunks of bounded size. A tile is a pair of chunks,
   and a point is replicated to every tile that pairs its chunk with a chunk in one of its buckets.
   Each candidate pair is therefore in exactly one tile, however many bands it shares, and a skewed
   bucket is spread over many tasks without being truncated.
4. Tiles are assigned to tasks by size, and candidates are verified on their full shingle sets.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymark.llm import arrays, links, shingles
from staymark.llm.sifting import split_by_candidate_keys
from staymark.llm.tables import (
    doc_key,
    packed,
    get_shuffle_partitions,
    stage_table,
    select_texts,
)
from staymark.llm.tiles import (
    LINK_SUMMARY_SCHEMA,
    summarise_tile_links,
    get_tile_side_indices,
)
from staymark.operators.frames import alias_columns
from staymark.operators.running import running_totals

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 300
CHUNK_TEXTS = 512
# Texts with more shingles than this count as multiple texts when sizing chunks.
_SHINGLES_PER_TEXT = 1_000
_SIGNATURE_BYTES = 2 << 20
_SIGNATURE_SCHEMA = (
    "id long, tie string, fingerprint binary, size long, bands array<long>"
)


class BandingConfig(NamedTuple):
    """LSH parameters for a signature of ``bands`` times ``rows`` MinHash values."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(
    threshold: float, recall: float, max_hashes: int = MAX_HASHES
) -> BandingConfig:
    """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        if BandingConfig(max_hashes // rows, rows).recall(threshold) >= recall:
            miss_prob = 1 - threshold**rows
            return BandingConfig(
                math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1, rows
            )
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    chunk_texts: int = CHUNK_TEXTS,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_links, class_id, kept, doc_key)`` per row.

    Two rows are linked if their sets of lower-cased word shingles have a Jaccard similarity of at
    least ``threshold``. ``n_links`` counts a row's direct links, and ``class_id`` is the smallest
    id in its cluster (connected component). Exactly one row per cluster is ``kept``, even among
    duplicate rows; null ids sort last.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts have no links.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs).withColumn("tie", doc_key())
    compute_signatures = arrays.with_memory_release(
        _compute_signatures,
        size=shingle_words,
        banding=choose_banding(threshold, recall),
    )
    members = links.stage_members(
        texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)
    )
    points = links.stage_points(members, "size", "bands")

    candidates = _find_candidate_chunks(points, chunk_texts).join(points, "node")
    candidates = candidates.select(
        "node", "copies", "chunk", "met", "size", "senior.tie"
    )
    candidates, n_tasks = _assign_tiles_to_tasks(candidates)
    candidate_texts, _ = split_by_candidate_keys(
        texts.select("tie", "text"), candidates.select("tie")
    )
    with_text = candidates.hint("merge").join(
        candidate_texts.dropDuplicates(["tie"]), "tie"
    )
    tile_rows = with_text.select("node", "copies", "chunk", "text", F.inline("tiles"))

    def find_tile_links(tile: pa.Table) -> pa.Table:
        side_indices = get_tile_side_indices(tile)
        tile_texts = tile["text"].combine_chunks()
        similarity = shingles.jaccard_matrix(tile_texts, shingle_words, *side_indices)
        return summarise_tile_links(tile, similarity >= threshold)

    by_tile = tile_rows.repartitionById(n_tasks, "task").groupBy("task", "low", "high")
    link_summaries = by_tile.applyInArrow(find_tile_links, LINK_SUMMARY_SCHEMA)
    return links.assign_duplicate_clusters(members, points, link_summaries).select(
        F.col("id").alias("doc_id"),
        "n_links",
        "class_id",
        "kept",
        F.col("tie").alias("doc_key"),
    )


def keep_cluster_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one unchanged copy of each row of ``docs`` that ``jaccard_join`` marked as ``kept``."""
    keep_flags = stage_table(clusters.select("doc_key", "kept"))
    dropped_keys = keep_flags.filter(~F.col("kept")).select("doc_key")
    candidates, unaffected = split_by_candidate_keys(
        packed(docs, doc_key=doc_key()), dropped_keys
    )
    representative_keys = keep_flags.filter("kept").hint("merge")
    representatives = candidates.dropDuplicates(["doc_key"]).join(
        representative_keys, "doc_key", "left_semi"
    )
    return unaffected.unionByName(representatives).select("row.*")


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], size: int, banding: BandingConfig
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches, _SIGNATURE_BYTES):
        words = shingles.split_shingle_words(block["text"])
        hashes = shingles.hash_shingles(words, size)
        bounds = pairwise(
            arrays.lengths_to_offsets(shingles.count_shingles(words, size))
        )
        shingle_sets = [
            arrays.sorted_distinct(hashes[start:stop]) for start, stop in bounds
        ]
        set_sizes = np.array(
            [len(shingle_set) for shingle_set in shingle_sets], np.int64
        )
        minhashes = shingles.compute_minhashes(
            np.concatenate(shingle_sets), set_sizes, banding.bands * banding.rows
        )

        band_hashes = np.arange(banding.bands, dtype=np.uint64)
        for row in np.split(minhashes[set_sizes > 0], banding.rows, axis=1):
            band_hashes = arrays.splitmix64(band_hashes + row)
        band_offsets = arrays.lengths_to_offsets((set_sizes > 0) * banding.bands)
        fingerprints = [
            xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in shingle_sets
        ]
        yield pa.record_batch(
            {
                "id": block["doc_id"],
                "tie": block["tie"],
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "size": set_sizes,
                "bands": arrays.to_list_array(
                    band_hashes.ravel().view(np.int64), band_offsets
                ),
            }
        )


def _find_candidate_chunks(points: DataFrame, chunk_texts: int) -> DataFrame:
    """For each point in a shared bucket, return its ``chunk`` and all chunks in its buckets (``met``)."""
    bucket_entries = points.select("node", F.explode("bands").alias("bucket"))
    buckets = bucket_entries.groupBy("bucket").agg(
        *alias_columns(leader=F.min("node"), points=F.count("*"))
    )
    shared_buckets = stage_table(buckets.filter(F.col("points") > 1).drop("points"))
    candidates = stage_table(
        bucket_entries.join(shared_buckets.hint("shuffle_hash"), "bucket")
    )

    weight = F.greatest(F.col("size") / _SHINGLES_PER_TEXT, F.lit(1.0)).alias("weight")
    group_members = candidates.groupBy("node").agg(F.min("leader").alias("leader"))
    group_members = stage_table(
        group_members.join(points.select("node", weight), "node")
    )
    n_chunks = F.ceil(F.sum("weight") / chunk_texts).alias("parts")
    groups = stage_table(group_members.groupBy("leader").agg(n_chunks))
    chunk = F.xxhash64("leader", F.pmod(F.xxhash64("node"), F.col("parts"))).alias(
        "chunk"
    )
    chunk_assignments = group_members.join(groups, "leader").select("node", chunk)

    with_chunks = stage_table(
        candidates.select("node", "bucket").join(chunk_assignments, "node")
    )
    bucket_chunks = with_chunks.groupBy("bucket").agg(
        F.sort_array(F.collect_set("chunk")).alias("met")
    )
    paired_chunks = F.array_distinct(F.flatten(F.collect_set("met"))).alias("met")
    return (
        with_chunks.join(stage_table(bucket_chunks), "bucket")
        .groupBy("node", "chunk")
        .agg(paired_chunks)
    )


def _assign_tiles_to_tasks(candidates: DataFrame) -> tuple[DataFrame, int]:
    """Return each candidate with its ``tiles (low, high, task)``, and the number of tasks.

    Hash partitioning could send several large tiles to one task. Instead, tiles are partitioned by
    cumulative size into equal ranges, each at least half the size of the largest tile.
    """
    tile_rows = candidates.withColumn("met", F.explode("met"))
    tile_key = {"low": F.least("chunk", "met"), "high": F.greatest("chunk", "met")}
    tile_rows = stage_table(tile_rows.withColumns(tile_key))
    tile_sizes = stage_table(
        tile_rows.groupBy(*tile_key).agg(F.sum("size").alias("size"))
    )
    total_size, max_size = (
        value or 1 for value in tile_sizes.agg(F.sum("size"), F.max("size")).first()
    )
    task_size = math.ceil(
        max(total_size / get_shuffle_partitions(candidates.sparkSession), max_size / 2)
    )
    cumulative_sizes = running_totals(
        tile_sizes, list(tile_key), {"end": F.col("size")}
    )
    task_assignments = stage_table(
        cumulative_sizes.selectExpr(
            *tile_key, f"int((end - size) div {task_size}) AS task"
        )
    )

    tiles = F.collect_list(F.struct(*task_assignments.columns)).alias("tiles")
    with_tiles = (
        tile_rows.join(task_assignments, list(tile_key))
        .groupBy("node", "copies", "chunk", "tie")
        .agg(tiles)
    )
    return stage_table(with_tiles), math.ceil(total_size / task_size)
