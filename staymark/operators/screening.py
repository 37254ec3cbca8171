"""Exact distribution statistics for features in long format: ``(feature, value)`` rows.

Values are aggregated to counts before sorting, so a common value such as 0 takes only one row.
"""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.functions.numbers import floor_div, sum_where
from staymark.operators import metrics
from staymark.operators.frames import lookup_join, small_table
from staymark.operators.running import running_totals
from staymark.sources.workspace import materialize

PSI_BINS = 10
PSI_MIN_SHARE = 0.0001


def class_separation(
    sparse_values: DataFrame, num_churners: int, num_non_churners: int
) -> DataFrame:
    """Compute class means and ROC AUC per feature from non-zero ``(feature, score, churn)``."""
    by = ["feature"]
    nonzero_counts = materialize(metrics.score_counts(sparse_values, by))
    zero_counts = nonzero_counts.groupBy(*by).agg(
        F.lit(0.0).alias("score"),
        (num_churners - F.sum("positives")).alias("positives"),
        (num_non_churners - F.sum("negatives")).alias("negatives"),
    )
    points = metrics.operating_points(nonzero_counts.unionByName(zero_counts), by)
    value = F.col("score")
    nonzero_members = sum_where(value != 0, "positives") + sum_where(
        value != 0, "negatives"
    )
    means = [
        F.try_divide(F.sum(value * F.col(count_col)), F.sum(count_col)).alias(name)
        for name, count_col in (
            ("churner_mean", "positives"),
            ("non_churner_mean", "negatives"),
        )
    ]
    return points.groupBy(*by).agg(
        nonzero_members.alias("nonzero_members"),
        *means,
        metrics.area_under_roc().alias("roc_auc"),
    )


def compute_correlations(values: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations; null if either feature is constant.

    ``values`` has one row per ``member_id`` and feature. Values and ranks are assembled into one
    vector per member, so a single distributed covariance computation gives both correlations.
    """
    counts = values.groupBy("feature", "value").count()
    cumulative = running_totals(
        counts, ["value"], {"last_rank": F.col("count")}, by=["feature"]
    )
    mean_rank = F.col("last_rank") - (F.col("count") - 1) / 2
    ranks = cumulative.select("feature", "value", mean_rank.alias("rank"))
    ranked = lookup_join(values, ranks, ["feature", "value"], spread_by="member_id")

    names = sorted(features)
    entries = [
        F.max(F.when(F.col("feature") == name, F.col(measure)))
        for measure in ("value", "rank")
        for name in names
    ]
    members = materialize(
        ranked.groupBy("member_id").agg(F.array(*entries).alias("entries"))
    )
    correlations = dict.fromkeys(combinations(range(len(names)), 2), (None, None))
    if members.count() > 1:
        vectors = members.select(array_to_vector("entries").alias("vector"))
        matrix = Correlation.corr(vectors, "vector").first()[0].toArray()
        for a, b in correlations:
            pearson = matrix[a, b]
            spearman = matrix[len(names) + a, len(names) + b]
            if not math.isnan(pearson + spearman):
                correlations[a, b] = (pearson, spearman)
    return small_table(
        values.sparkSession,
        [
            (names[a], names[b], *coefficients)
            for (a, b), coefficients in correlations.items()
        ],
        "feature_a string, feature_b string, pearson double, spearman double",
    )


def compute_drift(train_values: DataFrame, test_values: DataFrame) -> DataFrame:
    """Compute each feature's means, Kolmogorov-Smirnov statistic and population stability index."""
    splits = ("train", "test")
    combined = train_values.withColumn("side", F.lit("train")).union(
        test_values.withColumn("side", F.lit("test"))
    )
    counts = combined.groupBy("feature", "value").agg(
        *[F.count_if(F.col("side") == split).alias(split) for split in splits]
    )
    sums = {f"{split}_so_far": F.col(split) for split in splits}
    cumulative = running_totals(counts, ["value"], sums, by=["feature"])

    def share(column: str, split: str) -> Column:
        return F.try_divide(column, f"{split}_so_far_total")

    # A training decile is below a value if and only if its rank falls among the smaller values.
    count_below = F.col("train_so_far") - F.col("train")
    deciles_below = floor_div(
        count_below * PSI_BINS, F.greatest("train_so_far_total", F.lit(1))
    )
    psi_bin = F.least(deciles_below, F.lit(PSI_BINS - 1))
    bins = cumulative.groupBy(
        "feature", "train_so_far_total", "test_so_far_total", psi_bin
    ).agg(
        *[F.sum(split).alias(split) for split in splits],
        *[
            F.sum(F.col("value") * F.col(split)).alias(f"{split}_sum")
            for split in splits
        ],
        F.max(
            F.abs(share("train_so_far", "train") - share("test_so_far", "test"))
        ).alias("gap"),
    )
    expected, actual = (
        F.greatest(share(split, split), F.lit(PSI_MIN_SHARE)) for split in splits
    )
    psi_term = F.when(
        F.col("gap").isNotNull(), (actual - expected) * F.ln(actual / expected)
    )
    return bins.groupBy("feature").agg(
        *[
            F.sum(share(f"{split}_sum", split)).alias(f"{split}_mean")
            for split in splits
        ],
        F.max("gap").alias("ks"),
        F.sum(psi_term).alias("psi"),
    )


def covariate_balance(values: DataFrame) -> DataFrame:
    """Compute each feature's mean and SD by ``outreach``, and the standardized mean difference."""
    moments = []
    for group, flag in (("treated", 1), ("untreated", 0)):
        value = F.when(F.col("outreach") == flag, F.col("value"))
        # Merging partial moments can introduce floating-point error for a constant feature.
        stddev = F.when(F.min(value) == F.max(value), 0.0).otherwise(
            F.stddev_pop(value)
        )
        moments += [F.avg(value).alias(f"{group}_mean"), stddev.alias(f"{group}_sd")]
    pooled_sd = F.sqrt((F.col("treated_sd") ** 2 + F.col("untreated_sd") ** 2) / 2)
    smd = F.try_divide(F.col("treated_mean") - F.col("untreated_mean"), pooled_sd)
    return (
        values.groupBy("feature")
        .agg(*moments)
        .withColumn("standardized_difference", smd)
    )
