"""As-of join: match each left row to the latest right row at or before its timestamp.

To avoid a range join, both tables are unioned and a running aggregate forward-fills the latest
right row onto the left rows. The window is partitioned by key and time slice, so a hot key is
spread over many tasks. Matches from earlier slices are carried over from a summary with one row per
key and slice, which is combined map-side. A forward join uses the same logic on negated timestamps.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from staymark.functions.times import (
    DAY,
    epoch_micros,
    timedelta_to_micros,
    period_index,
)
from staymark.operators.frames import (
    alias_columns,
    quoted,
    require_distinct_names,
    union_all,
)
from staymark.sources.workspace import materialize

Direction = Literal["backward", "forward", "nearest"]


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    strict: bool = False,
    tolerance: timedelta | None = None,
    slice_length: timedelta = DAY,
    direction: Direction = "backward",
) -> DataFrame:
    """Left join each row to the latest right row with the same join keys ``on``.

    Each left row is returned once, with the non-key columns of its match. The match must be at or
    before the left time (strictly before if ``strict``) and at most ``tolerance`` earlier. Time
    columns are timestamps or dates, with dates treated as midnight. Ties are broken by the right
    columns in order, ascending with nulls last. Null keys and times never match, and unmatched left
    rows get nulls. ``slice_length`` affects only performance.

    With ``direction="forward"``, the match is the earliest right row at or after the left time.
    With ``direction="nearest"``, it is the closer of the two matches, or the earlier one on a tie.
    """
    if direction not in get_args(Direction):
        raise ValueError(f"{direction!r} is none of {get_args(Direction)}")
    value_cols = right.drop(*on).columns
    require_distinct_names(*left.columns, *value_cols)
    key = F.struct(*on).alias("key")
    valid_right, time, match = (
        right.dropna(subset=[*on, right_time]),
        F.col("time"),
        F.col("match"),
    )

    def add_matches(left_rows: DataFrame, sign: int) -> DataFrame:
        """Add the backward (``sign`` 1) or forward (-1) ``match``; its ``age`` is the time gap."""
        right_rows = valid_right.select(
            key, _match_struct(sign * epoch_micros(right_time), value_cols)
        )
        if left.schema[left_time].dataType == DateType():
            # Only the last row before each midnight can match, so pre-aggregate map-side.
            day = period_index(-match["age"] - (0 if strict else 1), DAY).alias("day")
            right_rows = (
                right_rows.groupBy("key", day)
                .agg(F.min(match).alias("match"))
                .drop("day")
            )
        left_rows = left_rows.withColumn("time", sign * time)
        events = materialize(
            union_all([left_rows, right_rows.withColumn("time", -match["age"])])
        )
        sliced = events.dropna(subset="time").withColumn(
            "slice", period_index(time, slice_length)
        )
        joined = union_all(
            [
                _resolve_matches(sliced, strict).drop("slice"),
                events.filter(time.isNull()),
            ]
        )
        match_with_age = match.withField("age", time + match["age"])
        return joined.withColumns({"time": sign * time, "match": match_with_age})

    has_key = ~F.array_contains(F.array(*map(F.isnull, on)), True)
    left_cols = alias_columns(
        row=F.struct("*"), time=F.when(has_key, epoch_micros(left_time))
    )
    joined = add_matches(
        left.select(key, *left_cols), -1 if direction == "forward" else 1
    )
    if direction == "nearest":
        joined = add_matches(joined.withColumnRenamed("match", "earlier"), -1)
        match = F.coalesce(
            F.when(match["age"] < F.col("earlier.age"), match), "earlier", match
        )
    if tolerance is not None:
        match = F.when(match["age"] <= timedelta_to_micros(tolerance), match)
    matched_cols = [
        match[f"value_{i}"].alias(name) for i, name in enumerate(value_cols)
    ]
    return joined.select("row.*", *matched_cols)


def _match_struct(micros: Column, value_cols: Sequence[str]) -> Column:
    """Encode a right row as a struct ordered so that the best match is the minimum."""
    fields = [(-micros).alias("age")]
    for i, name in enumerate(map(quoted, value_cols)):
        fields += [F.isnull(name).alias(f"null_{i}"), F.col(name).alias(f"value_{i}")]
    return F.struct(*fields).alias("match")


def _resolve_matches(events: DataFrame, strict: bool) -> DataFrame:
    """Return the left rows in ``events``, each with its best preceding ``match``."""
    is_left_row = F.isnotnull("row")
    slices = events.groupBy("key", "slice").agg(
        *alias_columns(best=F.min("match"), is_asked=F.bool_or(is_left_row))
    )
    prior_slices = (
        Window.partitionBy("key")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = slices.withColumn("match", F.min("best").over(prior_slices))
    carryover = carryover.filter(F.col("is_asked") & F.isnotnull("match"))

    # Carryover rows have a null time, so they sort first within their slice.
    running_window = (
        Window.partitionBy("key", "slice")
        .orderBy("time", ~is_left_row if strict else is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined = union_all([events, carryover.select("key", "slice", "match")])
    return combined.withColumn("match", F.min("match").over(running_window)).filter(
        is_left_row
    )
