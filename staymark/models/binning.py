"""Quantile binning: compute candidate split points and encode member features as bin indices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymark.functions.numbers import floor_div
from staymark.models.blocks import pack
from staymark.models.forest import SparseEntries, sort_key
from staymark.models.histograms import Bins
from staymark.models.settings import QUANTILES

SIGNIFICANT_BITS = 8


def learn_bins(vectors: DataFrame, n_members: int, quantiles: int = QUANTILES) -> Bins:
    """Compute split points for each feature: one at 0 and one per ``1 / quantiles`` of all members.

    Each distinct value is rounded once. Rounding bounds each feature's window partition regardless
    of member count and, unlike a quantile sketch, gives the same splits for any partitioning. The
    splits at 0 are not collected, and the number of other splits is at most ``quantiles`` times the
    mean number of entries per member.
    """
    entries = vectors.select(F.explode("features").alias("feature", "value"))
    value_counts = entries.groupBy("feature", "value").count()
    by_threshold = value_counts.groupBy(
        "feature", _round_up(F.col("value")).alias("threshold")
    )
    counts = by_threshold.agg(F.sum("count").alias("count"))
    feature_window = Window.partitionBy("feature").orderBy("threshold")
    cumulative_count = F.sum("count").over(feature_window)
    crosses_quantile = floor_div(cumulative_count * quantiles, n_members) > floor_div(
        (cumulative_count - F.col("count")) * quantiles, n_members
    )
    has_next = F.lead("threshold").over(feature_window).isNotNull()
    is_split = crosses_quantile & has_next & (F.col("threshold") != 0)
    split = F.when(is_split, F.struct("feature", "threshold"))
    max_feature, splits = (
        counts.withColumn("cut", split)
        .agg(F.max("feature"), F.collect_list("cut"))
        .first()
    )
    feature, threshold = np.array(sorted(splits)).reshape(-1, 2).T
    return Bins.of((max_feature or 0) + 1, feature.astype(np.int32), threshold)


def assign_bins(features: Column | str, bins: Bins) -> Column:
    """Return the bin indices of a feature map's entries as a packed binary column."""

    @F.arrow_udf("binary")
    def locate(feature_maps: pa.Array) -> pa.Array:
        entries = SparseEntries.from_maps(feature_maps)
        bin_indices = (
            np.searchsorted(sort_key(*bins), sort_key(entries.feature, entries.value))
            - 1
        )
        has_bin = (bin_indices >= 0) & (bins.feature[bin_indices] == entries.feature)
        offsets = np.searchsorted(entries.row[has_bin], np.arange(entries.members + 1))
        return pack(bin_indices[has_bin].astype(np.int32), offsets)

    return locate(features)


def _round_up(value: Column) -> Column:
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.abs(value))) + 1 - SIGNIFICANT_BITS)
    return F.when(value == 0, 0.0).otherwise(F.ceil(value / step) * step)
