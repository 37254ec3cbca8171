"""Compute link counts and duplicate clusters from the matches of a similarity join.

Rows with the same fingerprint are exact duplicates and collapse into a single *point*. A similarity
join compares points in tiles, and this module aggregates the per-tile results.

Both sides of every join here are staged tables, so that adaptive execution can split skewed keys.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymark.llm.tables import stage_table
from staymark.operators.frames import alias_columns


def stage_members(df: DataFrame) -> DataFrame:
    """Stage rows with ``id``, ``tie`` and ``fingerprint`` columns, adding a unique ``row`` id.

    Null fingerprints are replaced with unique ones, so those rows never count as exact duplicates.
    """
    numbered = df.withColumn("row", F.monotonically_increasing_id())
    fallback = F.concat(F.lit("row "), F.col("row").cast("string")).cast("binary")
    return stage_table(
        numbered.withColumn("fingerprint", F.coalesce("fingerprint", fallback))
    )


def stage_points(members: DataFrame, *payload_cols: str) -> DataFrame:
    """Stage one row per fingerprint with its ``node`` id, ``copies`` count and ``payload_cols``."""
    sort_key = F.struct(F.isnull("id").alias("unknown"), "id", "tie", "row")
    return stage_table(
        members.groupBy("fingerprint").agg(
            *alias_columns(
                node=F.min("row"), copies=F.count("*"), senior=F.min(sort_key)
            ),
            *[F.first(column).alias(column) for column in payload_cols],
        )
    )


def assign_duplicate_clusters(
    members: DataFrame, points: DataFrame, tile_results: DataFrame
) -> DataFrame:
    """Return ``(id, tie, n_links, class_id, kept)`` for every member.

    ``class_id`` is the smallest id in the cluster. Exactly one row per cluster is marked ``kept``:
    the row with that id, with ties broken by the smallest ``tie``.
    """
    tile_results = stage_table(tile_results)
    degrees = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    labels = connected_components(tile_results.select("node", "root"))
    labelled = stage_table(
        points.join(degrees, "node", "left")
        .join(labels, "node", "left")
        .select(
            "fingerprint",
            "senior",
            F.coalesce("label", "node").alias("label"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    representatives = stage_table(
        labelled.groupBy("label").agg(F.min("senior").alias("head"))
    )
    return members.join(labelled.join(representatives, "label"), "fingerprint").select(
        "id",
        "tie",
        "n_links",
        *alias_columns(
            class_id=F.col("head.id"), kept=F.col("row") == F.col("head.row")
        ),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for non-isolated nodes in two-column ``edges``; labels are node ids.

    Each step relabels every node to the minimum of itself and its neighbours, then drops
    self-loops. Ordering by id contracts a star in one step. Every third step orders by a reseeded
    hash, which shrinks any graph by a constant factor (Bögeholz, Brand and Todor, 2020).
    """
    edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    labels = None
    for step in count(1):
        a_hash_lower = F.xxhash64("a", F.lit(step)) < F.xxhash64("b", F.lit(step))
        by_hash = step % 3 == 0
        min_node = (
            F.when(a_hash_lower, F.col("a")).otherwise(F.col("b"))
            if by_hash
            else F.least("a", "b")
        )
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_node.alias("label")
        )
        priority = F.xxhash64("label", F.lit(step)) if by_hash else F.col("label")
        mapping = stage_table(
            endpoints.groupBy("node").agg(F.min_by("label", priority).alias("label"))
        )
        labels = (
            mapping
            if labels is None
            else stage_table(_relabel_nodes(labels, "label", mapping))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping
        ).filter(F.col("a") != F.col("b"))
        edges = stage_table(
            contracted.select(
                *alias_columns(a=F.least("a", "b"), b=F.greatest("a", "b"))
            ).distinct()
        )
        if edges.isEmpty():
            return labels


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "target"), column, "left")
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)
