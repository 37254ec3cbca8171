"""Calibration metrics and isotonic regression for churn scores."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymark.functions.numbers import floor_div
from staymark.operators.running import range_slices

BANDS = 10
SLICES_PER_MERGE = 128


def calibration_bands(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare predicted and observed churn in equal-width score bands.

    Each row also includes the expected calibration error (ECE) of its group.
    """
    band = F.least(F.floor(F.col("score") * BANDS), F.lit(BANDS - 1)).cast("int")
    bands = scored.groupBy(*by, band.alias("band")).agg(
        F.count("*").alias("members"),
        F.sum("churn").alias("churners"),
        F.avg("score").alias("mean_score"),
        F.avg("churn").alias("churn_rate"),
        F.avg((F.col("score") - F.col("churn")) ** 2).alias("brier"),
    )
    group_window = Window.partitionBy(*by)
    weighted_gap = F.abs(F.col("mean_score") - F.col("churn_rate")) * F.col("members")
    error = F.sum(weighted_gap).over(group_window) / F.sum("members").over(group_window)
    return bands.withColumn("calibration_error", error)


def isotonic_steps(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit an exact isotonic regression of churn on score and return one row per constant step.

    Adjacent violators can be pooled in any order, so each slice of the score range is pooled
    independently and neighbouring slices are then merged in a tree reduction. Pooled slices are
    small: each step has a distinct churn rate, and n members can form only about n^(2/3) of them.
    """
    counts = scored.groupBy(*by, F.col("score").alias("min_score")).agg(
        F.count("*").alias("members"), F.sum("churn").alias("churners")
    )
    sliced, num_slices = range_slices(counts, [*by, "min_score"])
    last_slice = num_slices - 1
    steps = _pool_violators(sliced.withColumn("max_score", F.col("min_score")), by)
    while last_slice:
        last_slice //= SLICES_PER_MERGE
        merged = steps.withColumn(
            "_slice", floor_div(F.col("_slice"), SLICES_PER_MERGE)
        )
        steps = _pool_violators(merged, by)
    step_no = F.row_number().over(Window.partitionBy(*by).orderBy("min_score"))
    return steps.select(
        *by,
        step_no.cast("long").alias("step_no"),
        "min_score",
        "max_score",
        "members",
        "churners",
        (F.col("churners") / F.col("members")).alias("probability"),
    )


def _pool_violators(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    def pool_slice(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("min_score")
        members = pdf["members"].to_numpy()
        churners = pdf["churners"].to_numpy()
        starts = _step_starts(members, churners)
        return pdf.iloc[starts].assign(
            max_score=np.maximum.reduceat(pdf["max_score"].to_numpy(), starts),
            members=np.add.reduceat(members, starts),
            churners=np.add.reduceat(churners, starts),
        )

    return steps.groupBy(*by, "_slice").applyInPandas(pool_slice, steps.schema)


def _step_starts(members: np.ndarray, churners: np.ndarray) -> np.ndarray:
    """Return the start index of each pooled step.

    Steps start at the vertices of the lower convex hull of the cumulative counts. A segment is one
    step unless a point lies below its chord, in which case the farthest such point is a vertex.
    Depths are exact integer cross products, so equal rates always pool. Each segment takes one
    vectorised pass.
    """
    dtype = np.int64 if members.sum() < 2**31 else object
    x, y = (
        np.append(0, counts.cumsum()).astype(dtype) for counts in (members, churners)
    )
    starts, segments = [], [(0, len(members))]
    while segments:
        start, stop = segments.pop()
        dx = x[start:stop] - x[start]
        dy = y[start:stop] - y[start]
        depths = dx * (y[stop] - y[start]) - dy * (x[stop] - x[start])
        if (vertex := start + depths.argmax()) == start:
            starts.append(start)
        else:
            segments += [(vertex, stop), (start, vertex)]
    return np.array(starts)
