"""Merge time intervals within a table, and join two tables on interval overlap.

Intervals are half-open: ``[start, end)``. Bounds are timestamps, or dates interpreted as midnight.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymark.functions.numbers import ceil_div
from staymark.functions.times import (
    as_timestamp,
    epoch_micros,
    timedelta_to_micros,
    period_index,
)
from staymark.operators.frames import (
    alias_columns,
    quoted_columns,
    require_distinct_names,
    union_all,
)
from staymark.sources.workspace import materialize

# Bin width grows by a factor of 2 ** _BITS_PER_LEVEL from one level to the next.
_BITS_PER_LEVEL = 2


def merge_intervals(
    df: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    min_gap: timedelta = timedelta.resolution,
    slice_length: timedelta | None = None,
) -> DataFrame:
    """Merge each group's intervals less than ``min_gap`` apart, returning ``(*by, start, end)``.

    By default, only overlapping or adjacent intervals are merged. Intervals that are reversed or
    have a null bound are dropped.

    Groups of bounded size (e.g. one row per day) need only a single sort. For unbounded groups, set
    ``slice_length``. Each time slice is then merged independently, seeded with the maximum end of
    the preceding slices, and only its first and last runs are merged across slices.
    """
    df = df.select(*by, start, end).filter(F.col(start) <= F.col(end))
    if slice_length is None:
        return _merge_into_runs(df, by, start, end, min_gap).drop("_run")

    slice_keys = [*by, "_slice"]
    sliced = materialize(
        df.withColumn("_slice", period_index(epoch_micros(start), slice_length))
    )
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_ends = sliced.groupBy(slice_keys).agg(F.max(end).alias(end))
    # A seed row has a null start, so it sorts first in its slice.
    seeds = slice_ends.withColumn(end, F.max(end).over(preceding))
    runs = _merge_into_runs(
        union_all([sliced, seeds]), slice_keys, start, end, min_gap
    ).dropna(subset=start)
    is_inner = F.col("_run").between(
        1, F.max("_run").over(Window.partitionBy(slice_keys)) - 1
    )
    runs = materialize(runs.withColumn("_is_inner", is_inner))
    merged_boundary_runs = merge_intervals(
        runs.filter("NOT _is_inner"), by, start, end, min_gap
    )
    return merged_boundary_runs.union(runs.filter("_is_inner").select(*by, start, end))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_interval: tuple[str, str],
    right_interval: tuple[str, str],
) -> DataFrame:
    """Join rows that have equal ``on`` keys and overlapping ``(start, end)`` intervals.

    The result has the columns of both sides plus ``overlap_start`` and ``overlap_end``. Empty or
    reversed intervals, null bounds and null keys never match.

    This is an equi-join on time bins, so hot keys are distributed across tasks and distant
    intervals are never compared. Bin width grows with each level, and an interval is assigned the
    lowest level at which it spans at most two bins. Two intervals are joined at the longer one's
    level, and the pair is emitted only in the bin where the overlap starts. As a result, long
    intervals need no extra replication, there is no bin size to tune, and no pair is duplicated.
    """
    require_distinct_names(
        *left.columns, *right.drop(*on).columns, "overlap_start", "overlap_end"
    )
    left_levelled = _assign_bin_levels(left, on, *left_interval)
    right_levelled = _assign_bin_levels(right, on, *right_interval)
    # ``host`` is the side whose level a pair is joined at. Ties go to the left side.
    left_binned = _replicate_to_bins(
        left_levelled,
        "left",
        F.filter(
            _distinct_levels(right_levelled), lambda level: level > F.col("level")
        ),
    )
    right_binned = _replicate_to_bins(
        right_levelled,
        "right",
        F.filter(
            _distinct_levels(left_levelled), lambda level: level >= F.col("level")
        ),
    )

    candidates = left_binned.join(right_binned, ["key", "host", "level", "bin"])
    start = F.greatest("left.start", "right.start")
    end = F.least("left.end", "right.end")
    pairs = candidates.filter(
        (start < end) & (_bin_index(start) == F.col("bin"))
    ).select(
        "left.row.*", *[f"right.row.{name}" for name in quoted_columns(right.drop(*on))]
    )
    bounds = zip(left_interval, right_interval, strict=True)
    starts, ends = (map(as_timestamp, names) for names in bounds)
    return pairs.withColumns(
        {"overlap_start": F.greatest(*starts), "overlap_end": F.least(*ends)}
    )


def _merge_into_runs(
    df: DataFrame, by: Sequence[str], start: str, end: str, min_gap: timedelta
) -> DataFrame:
    """Return each group's merged intervals as ``(*by, _run, start, end)``, numbered from 0."""
    window = Window.partitionBy(*by).orderBy(start, end)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    gap = epoch_micros(start) - epoch_micros(F.max(end).over(preceding))
    flagged = df.withColumn("_opens", gap >= timedelta_to_micros(min_gap))
    numbered = flagged.withColumn("_run", F.count_if("_opens").over(window))
    return numbered.groupBy(*by, "_run").agg(
        F.min(start).alias(start), F.max(end).alias(end)
    )


def _assign_bin_levels(
    df: DataFrame, on: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return ``(key, row, start, end, level)``, where bins are ``2 ** level`` microseconds wide."""
    bounds = alias_columns(start=epoch_micros(start), end=epoch_micros(end))
    non_null = df.dropna(subset=[*on, start, end])
    intervals = non_null.select(
        *alias_columns(key=F.struct(*on), row=F.struct("*")), *bounds
    )
    duration_bits = F.length(F.bin(F.col("end") - F.col("start")))
    level = (ceil_div(duration_bits, _BITS_PER_LEVEL) * _BITS_PER_LEVEL).cast("int")
    return materialize(
        intervals.filter(F.col("start") < F.col("end")).withColumn("level", level)
    )


def _distinct_levels(intervals: DataFrame) -> Column:
    """Collect the distinct bin levels (at most 32) into an array literal."""
    return F.lit(intervals.agg(F.collect_set("level")).first()[0]).cast("array<int>")


def _replicate_to_bins(
    intervals: DataFrame, side: str, probe_levels: Column
) -> DataFrame:
    """Replicate each interval to the bins it spans at its own level and at ``probe_levels``.

    ``host`` is ``side`` at the interval's own level, and the opposite side at the probe levels.
    """

    def make_level_key(host: str, level: Column) -> Column:
        return F.struct(*alias_columns(host=F.lit(host), level=level))

    other_side = "right" if side == "left" else "left"
    probe_keys = F.transform(
        probe_levels, lambda level: make_level_key(other_side, level)
    )
    level_keys = F.inline(
        F.array_append(probe_keys, make_level_key(side, F.col("level")))
    )
    replicated = intervals.select(
        "key", F.struct("row", "start", "end").alias(side), level_keys
    )
    bins = F.sequence(
        _bin_index(F.col(f"{side}.start")), _bin_index(F.col(f"{side}.end") - 1)
    )
    return replicated.withColumn("bin", F.explode(bins))


def _bin_index(micros: Column) -> Column:
    return F.call_function("shiftright", micros, F.col("level"))
