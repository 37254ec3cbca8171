"""Near-duplicate vector detection using an exact metric range join.

For unit vectors, a cosine similarity of at least ``c`` means a distance of at most
``r = sqrt(2 - 2c)``. Pivots sampled from each label's vectors partition them into Voronoi cells: a
vector's home cell is that of its nearest pivot. By the triangle inequality, a vector can only be
within ``r`` of one in another cell if that cell's pivot is at most ``2r`` farther away than its own,
so it is only replicated to such cells. Replication between two cells goes in one direction, so each
pair is compared once. Cells are joined independently, and oversized cells are split into tiles. The
choice of pivots affects performance but never the result.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymark.llm import arrays, links
from staymark.llm.tables import stage_table
from staymark.llm.tiles import (
    LINK_SUMMARY_SCHEMA,
    summarise_tile_links,
    get_tile_side_indices,
)
from staymark.operators.frames import alias_columns

MIN_COSINE = 0.93
CELL_ROWS = 2_000
MIN_PIVOTS = 16
MAX_PIVOTS = 2_048
_ROWS_PER_PART = 20_000
_ROWS_PER_BATCH = 1_024
# Relax the distance bounds so that floating-point error never excludes a vector from a cell.
_TOLERANCE = 1e-6


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_rows: int = CELL_ROWS,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Two rows are linked if they have the same label and dimension and their cosine similarity, in
    double precision, is at least ``min_cosine``. A row has no links if its label is null, or if its
    vector is null, empty or zero or has a null or non-finite element. ``component_id`` is the
    smallest id in the connected component. Exactly one row per component is ``kept``, even among
    duplicate rows; null ids sort last. Extra columns are ignored, and empty input returns no rows.

    Each label gets one pivot per ``cell_rows`` distinct vectors, capped at ``max_pivots``. The lower
    bound is ``MIN_PIVOTS`` or the square root of the vector count, whichever is smaller.
    """
    members, points = deduplicate_vectors(vectors)
    assignments = assign_points_to_cells(
        points, math.sqrt(max(2 - 2 * min_cosine, 0)), cell_rows, max_pivots
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        unit_vectors, (low, high) = _normalise_vectors(
            tile["embedding"].combine_chunks()
        ), get_tile_side_indices(tile)
        return summarise_tile_links(
            tile, unit_vectors[low] @ unit_vectors[high].T >= min_cosine
        )

    tiles = _build_tiles(assignments, cell_rows).join(
        points.select("node", "copies", "embedding"), "node"
    )
    by_tile = tiles.groupBy("space", "cell", "low", "high")
    link_summaries = by_tile.applyInArrow(find_tile_links, LINK_SUMMARY_SCHEMA)
    return links.assign_duplicate_clusters(members, points, link_summaries).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        "kept",
    )


def deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group identical vectors and return the members and points tables used by ``links``.

    Points can only be linked if they share a non-null ``space`` (label and dimension).
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    space = F.when(
        is_valid, F.to_json(F.struct("label", F.size("embedding").alias("length")))
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    rows = vectors.select(
        "embedding", *alias_columns(id=F.col("vec_id"), tie=digest, space=space)
    )
    fingerprint = F.when(F.isnotnull("space"), F.col("tie"))
    members = links.stage_members(rows.withColumn("fingerprint", fingerprint))
    return members, links.stage_points(members, "space", "embedding")


def assign_points_to_cells(
    points: DataFrame,
    radius: float,
    cell_rows: int = CELL_ROWS,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Return ``(node, space, cell, home)`` for each point's home cell and each of its replicas.

    Each space is processed in partitions of bounded size, each with a copy of the space's pivots.
    """
    size = F.count("*")
    sample_hash = F.xxhash64("fingerprint").alias("draw")
    target_pivots = F.greatest(
        size / cell_rows, F.least(F.sqrt(size), F.lit(MIN_PIVOTS))
    )
    counts = alias_columns(
        size=size,
        pivots=F.least(F.ceil(target_pivots), F.lit(max_pivots)).cast("int"),
        parts=F.ceil(size / _ROWS_PER_PART),
    )
    space_stats = stage_table(
        points.dropna(subset="space").groupBy("space").agg(*counts)
    )
    with_stats = points.select("node", "space", "embedding", sample_hash).join(
        space_stats, "space"
    )

    # Sample about twice the required pivots first, to avoid collecting a large space in one task.
    sample_fraction = (2 * F.col("pivots") + 100) / F.col("size")
    sampled = with_stats.filter(F.col("draw") / 2.0**64 + 0.5 <= sample_fraction)
    bottom_k = F.slice(
        F.sort_array(F.collect_list(F.struct("draw", "embedding"))), 1, "pivots"
    )
    pivots = sampled.groupBy("space", "pivots", "parts").agg(
        bottom_k["embedding"].alias("vectors")
    )
    replicated_pivots = pivots.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )

    partitions = with_stats.withColumn("part", F.pmod("draw", "parts")).groupBy(
        "space", "part"
    )
    cogrouped = partitions.cogroup(
        stage_table(replicated_pivots).groupBy("space", "part")
    )
    schema = "node long, space string, cell long, home boolean"
    return stage_table(
        cogrouped.applyInArrow(partial(_assign_part_to_cells, radius=radius), schema)
    )


def compute_cell_membership(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a mask of all the cells it is assigned to."""
    sq_distances = _squared_distances(unit_vectors, pivots)
    home_cells = sq_distances.argmin(axis=1)
    cells = np.arange(len(pivots))
    min_sq_distances = sq_distances.min(axis=1, keepdims=True)
    in_range = (
        np.sqrt(sq_distances) <= np.sqrt(min_sq_distances) + 2 * radius + _TOLERANCE
    )
    # The vector must also be within the radius of the hyperplane that bisects the two pivots.
    pivot_distances = np.sqrt(_squared_distances(pivots[home_cells], pivots))
    in_range &= (
        sq_distances - min_sq_distances <= 2 * radius * pivot_distances + _TOLERANCE
    )
    # Choose the replication direction by parity to balance replicas across cells.
    is_replica_target = (cells > home_cells[:, None]) == (
        (cells + home_cells[:, None]) % 2 == 0
    )
    return home_cells, (in_range & is_replica_target) | (cells == home_cells[:, None])


def _assign_part_to_cells(
    points: pa.Table, pivots: pa.Table, radius: float
) -> pa.Table:
    unit_pivots = _normalise_vectors(pivots["vectors"][0].values)
    assignments = []
    for batch in points.to_batches(_ROWS_PER_BATCH):
        home_cells, membership = compute_cell_membership(
            _normalise_vectors(batch["embedding"]), unit_pivots, radius
        )
        rows, cells = np.nonzero(membership)
        batch_assignments = (
            batch.select(["node", "space"]).take(rows).append_column("cell", cells)
        )
        assignments.append(
            batch_assignments.append_column("home", cells == home_cells[rows])
        )
    return pa.Table.from_batches(assignments)


def _build_tiles(assignments: DataFrame, cell_rows: int) -> DataFrame:
    """Split each cell into home chunks, then replica chunks, and pair each home chunk with every chunk.

    If two pivots have the same direction, one of their cells contains only replicas. That cell gets
    no tiles, because its vectors are compared in other cells.
    """
    is_home = F.col("home")
    n_home_chunks = F.col("own")
    n_replica_chunks = F.col("guests")
    chunk_counts = assignments.groupBy("space", "cell").agg(
        F.ceil(F.count_if(is_home) / cell_rows).alias("own"),
        F.ceil(F.count_if(~is_home) / cell_rows).alias("guests"),
    )
    node_hash = F.xxhash64("node")
    chunk = F.when(is_home, F.pmod(node_hash, n_home_chunks)).otherwise(
        n_home_chunks + F.pmod(node_hash, n_replica_chunks)
    )
    paired_chunk = F.explode(
        F.sequence(
            F.lit(0),
            F.when(is_home, n_home_chunks + n_replica_chunks).otherwise(n_home_chunks)
            - 1,
        )
    )
    tile_rows = assignments.join(
        stage_table(chunk_counts.filter(n_home_chunks > 0)), ["space", "cell"]
    ).select("node", "space", "cell", *alias_columns(chunk=chunk, met=paired_chunk))
    return tile_rows.withColumns(
        {"low": F.least("chunk", "met"), "high": F.greatest("chunk", "met")}
    )


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of L2-normalised rows."""
    matrix = arrays.flatten_lists(vectors)[0].astype(float).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.maximum(sq_distances, 0)
