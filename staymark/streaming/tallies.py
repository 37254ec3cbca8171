"""Partial aggregates (counts and time ranges per grouping key) for two-stage aggregations.

Partial aggregates can be merged in any order, so results do not depend on batch boundaries or
late-arriving rows. Spark's state store emits only changed keys, so when a job also needs related
keys, each micro-batch appends its partial aggregates to a plain Parquet table.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymark.operators.digests import tally
from staymark.sources.stored import AppendOnlyTable
from staymark.sources.workspace import materialize
from staymark.streaming.runner import batch_commit_metadata, is_batch_pending

TALLIES_PER_TASK = 500_000


def repartition_by_member(counts: DataFrame) -> DataFrame:
    """Repartition stored counts by ``member_id``, scaling the partition count with the row count.

    Subsequent merges, joins by member and member counts need no further shuffle.
    """
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(counts.count() / TALLIES_PER_TASK))
    return counts.repartition(num_partitions, "member_id")


def merge_tallies(counts: DataFrame) -> DataFrame:
    """Merge partial aggregates that share a grouping key."""
    return counts.groupBy(*counts.drop("events", "first_ts", "last_ts").columns).agg(
        F.sum("events").alias("events"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def append_batch_counts(
    table: AppendOnlyTable,
    events: DataFrame,
    batch_id: int,
    count_fn: Callable[[DataFrame], DataFrame] = tally,
) -> DataFrame:
    """Aggregate a micro-batch with ``count_fn``, append the counts idempotently and return them."""
    batch_counts = materialize(count_fn(events))
    if is_batch_pending(table, batch_id):
        table.append(batch_counts, batch_commit_metadata(batch_id))
    return batch_counts
