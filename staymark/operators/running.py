"""Compute running totals and row numbers over a global order without a single-task bottleneck.

A plain ``Window.partitionBy(group).orderBy(...)`` sorts each group in a single task. This module
range-partitions rows into slices using sampled boundaries, so a large group, or a large tie broken
by a later sort key, is spread over many tasks. Rows are shuffled once, by slice. Each slice is
summed independently and offset by the totals of preceding slices, which are aggregated map-side.

An order is a list of sort keys, ascending with nulls first. Use ``descending`` to reverse the order
of a numeric column.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from staymark.functions.numbers import zero_if_null
from staymark.operators.frames import lookup_join, quoted_columns
from staymark.sources.workspace import materialize

Order = Sequence[Column | str]

ROWS_PER_SLICE = 1_000_000
SAMPLES_PER_SLICE = 50
# Maximum number of ranges derived from one sample. More slices require two-level partitioning.
MAX_PARTS = 512


def descending(number: str) -> list[Column]:
    """Return sort keys that order a numeric column descending, with nulls last."""
    return [F.isnull(number), -F.col(number)]


def range_slices(df: DataFrame, order: Order) -> tuple[DataFrame, int]:
    """Add ``_slice``, a range partition ID following ``order``, and also return the slice count.

    There is one slice per ``ROWS_PER_SLICE`` rows, and at least one per core if the session has
    that many shuffle partitions. Above ``MAX_PARTS``, each range is split again using its own
    sample. This bounds both the sample sorted by one task and the boundaries embedded in the plan.
    """
    spark, df = df.sparkSession, materialize(df)
    num_rows = df.count()
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_slices = max(
        num_rows / ROWS_PER_SLICE,
        min(shuffle_partitions, spark.sparkContext.defaultParallelism),
    )
    num_inner = min(math.ceil(target_slices / MAX_PARTS), MAX_PARTS)
    num_outer = min(math.ceil(target_slices / num_inner), MAX_PARTS)
    keys = [F.col(key) if isinstance(key, str) else key for key in order]
    keyed = df.withColumn(
        "_key", F.struct(*[key.alias(f"k{i}") for i, key in enumerate(keys)])
    )

    def sample(num_slices: int) -> DataFrame:
        return keyed.sample(
            min(SAMPLES_PER_SLICE * num_slices / max(num_rows, 1), 1.0), seed=0
        )

    [bounds_json] = sample(num_outer).agg(F.to_json(_cuts(num_outer))).first()
    bounds = F.from_json(F.lit(bounds_json), ArrayType(keyed.schema["_key"].dataType))
    if num_inner == 1:
        return (
            _with_bucket_index(keyed, bounds, num_outer, "_slice").drop("_key"),
            num_outer,
        )

    sampled = _with_bucket_index(
        sample(num_outer * num_inner), bounds, num_outer, "_range"
    )
    inner_bounds = sampled.groupBy("_range").agg(_cuts(num_inner).alias("_cuts"))
    ranges = lookup_join(
        _with_bucket_index(keyed, bounds, num_outer, "_range"),
        inner_bounds,
        ["_range"],
        "_key",
        "left",
    )
    sliced = _with_bucket_index(ranges, F.col("_cuts"), num_inner, "_slice")
    slice_id = F.col("_range") * num_inner + F.col("_slice")
    return (
        sliced.select(*quoted_columns(df), slice_id.alias("_slice")),
        num_outer * num_inner,
    )


def running_totals(
    df: DataFrame, order: Order, sums: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add an inclusive running total and a group total ``<name>_total`` for each entry in ``sums``.

    ``order`` should be unique within each group, and the ``by`` columns must not be null.
    """
    sliced, num_slices = range_slices(
        df.withColumn("_everyone", F.lit(True)), [*by, *order]
    )
    group_cols = list(by) or ["_everyone"]
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Hash partitioning would cause skew, giving some tasks several slices and leaving others idle.
    partitioned, offsets = (
        table.repartitionById(num_slices, "_slice")
        for table in (sliced, slice_offsets(sliced, group_cols, sums))
    )
    return partitioned.join(
        offsets.hint("shuffle_hash"), [*group_cols, "_slice"]
    ).select(
        *quoted_columns(df),
        *[
            (F.col(f"_{name}_before") + F.sum(value).over(running_window)).alias(name)
            for name, value in sums.items()
        ],
        *[f"{name}_total" for name in sums],
    )


def with_position(
    df: DataFrame, order: Order, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group, in the given order."""
    return running_totals(df, order, {output_col: F.lit(1)}, by).drop(
        f"{output_col}_total"
    )


def _cuts(parts: int) -> Column:
    """Aggregate sampled keys into the boundaries of at most ``parts`` equal-sized ranges."""
    step = F.ceil(F.count("*") / parts)
    keys = F.sort_array(F.collect_list("_key"))
    return F.filter(keys, lambda _, index: (index > 0) & (index % step == 0))


def _with_bucket_index(
    keyed: DataFrame, bounds: Column, parts: int, output_col: str
) -> DataFrame:
    """Add the number of ``bounds`` at or below each row's key, found by binary search."""
    bucketed = keyed.withColumn(output_col, F.lit(0))
    for bit in reversed(range((parts - 1).bit_length())):
        candidate = F.col(output_col) + 2**bit
        meets_bound = F.get(bounds, candidate - 1) <= F.col("_key")
        bucketed = bucketed.withColumn(
            output_col, F.when(meets_bound, candidate).otherwise(F.col(output_col))
        )
    return bucketed


def slice_offsets(
    sliced: DataFrame, group_cols: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Compute ``_<name>_before`` and ``<name>_total`` for each sum, per group and ``_slice``.

    Each window partition has at most one row per slice.
    """
    slice_totals = sliced.groupBy(*group_cols, "_slice").agg(
        *[F.sum(value).alias(name) for name, value in sums.items()]
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_totals.select(
        *group_cols,
        "_slice",
        *[
            zero_if_null(F.sum(name).over(preceding_window)).alias(f"_{name}_before")
            for name in sums
        ],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in sums],
    )
