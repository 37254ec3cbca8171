"""Subtotals over grouping sets, cubes and rollups, with exact distinct member counts.

Aggregated dimensions are null in subtotal rows. The ``rolled_up`` bitmask distinguishes them from
nulls in the data: one bit per dimension, most significant first, set if it is aggregated.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Grouping(NamedTuple):
    """Dimension columns and the grouping sets defined over them."""

    dimensions: Sequence[str]
    sets: Sequence[Sequence[str]]

    @classmethod
    def cube(cls, *dimensions: str) -> Self:
        """Build a grouping set for every subset of the dimensions."""
        sizes = range(len(dimensions) + 1)
        return cls(
            dimensions,
            [cols for size in sizes for cols in combinations(dimensions, size)],
        )

    @classmethod
    def rollup(cls, *dimensions: str) -> Self:
        """Build a grouping set for every prefix of the dimensions, ordered coarse to fine."""
        return cls(
            dimensions, [dimensions[:size] for size in range(len(dimensions) + 1)]
        )


def compute_subtotals(
    df: DataFrame, grouping: Grouping, sum_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, *dimensions, rolled_up, *sum_cols)`` for all grouping sets in one pass.

    Empty input produces no rows.
    """
    grouped = df.groupingSets(
        [[*by, *cols] for cols in grouping.sets], *by, *grouping.dimensions
    )
    totals = [F.sum(name).alias(name) for name in sum_cols]
    return grouped.agg(F.grouping_id().cast("int").alias("rolled_up"), *totals)


def audience_subtotals(
    events: DataFrame,
    members: DataFrame,
    event_grouping: Grouping,
    member_grouping: Grouping,
    audiences: Mapping[str, Column],
) -> DataFrame:
    """Count events and distinct members for every pair of event and member grouping sets.

    Returns ``(rolled_up, *dimensions, events, *audiences)``. ``members`` must be unique on
    ``member_id``; unmatched events get null member attributes. ``events`` counts all rows, and each
    audience column counts the distinct non-null members that satisfy its condition.

    A plain cube with distinct counts expands each event once per grouping set and count. Since a
    member has a single value per member dimension, distinct counts are additive across those
    dimensions. Only the event grouping sets are computed per member, from pre-aggregated rows; the
    member grouping sets are computed on the small aggregated result.
    """
    event_counts = events.groupBy("member_id", *event_grouping.dimensions).agg(
        F.count("*").alias("events")
    )
    is_member = F.isnotnull("member_id")
    flags = {
        name: F.when(is_member & condition, 1).otherwise(0)
        for name, condition in audiences.items()
    }
    enriched = event_counts.join(members, "member_id", "left").withColumns(flags)

    member_keys = ["member_id", *member_grouping.dimensions, *audiences]
    per_member = compute_subtotals(enriched, event_grouping, ["events"], by=member_keys)
    per_member = per_member.withColumnRenamed("rolled_up", "_of_events")
    event_keys = ["_of_events", *event_grouping.dimensions]
    sum_cols = ["events", *audiences]
    base_totals = per_member.groupBy(*event_keys, *member_grouping.dimensions).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    rolled_up = F.shiftleft("_of_events", len(member_grouping.dimensions)) + F.col(
        "rolled_up"
    )
    return compute_subtotals(
        base_totals, member_grouping, sum_cols, by=event_keys
    ).select(
        rolled_up.alias("rolled_up"),
        *event_grouping.dimensions,
        *member_grouping.dimensions,
        *sum_cols
    )
