"""Approximate aggregations with documented error bounds that shuffle only sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymark.functions.numbers import zero_if_null
from staymark.operators import metrics
from staymark.operators.activity import drop_null_members
from staymark.operators.frames import lookup_join, union_all

# 2^14 registers give a standard error of 0.8% and exact results at low cardinality.
HLL_PRECISION = 14
# The frequent-items sketch's error is below 3.5 / TRACKED_MEMBERS of the row count.
TRACKED_MEMBERS = 6000
# Per-task sketches are first merged in this many groups, so no single task merges them all.
SKETCH_GROUPS = 1000
# 2^9 score bins separated by 2^9 - 1 boundaries.
AUC_BIN_BITS = 9


def weekly_reach(visits: DataFrame) -> DataFrame:
    """Estimate distinct members and URLs per ``topic`` and ``week_start``.

    ``overall_members`` estimates the topic's distinct members across all weeks.
    """
    # Hash URLs because the sketch ignores empty strings, which should count as a URL.
    url_hash = F.when(F.col("url").isNotNull(), F.xxhash64("url"))
    weekly_sketches = visits.groupBy("topic", "week_start").agg(
        F.count("*").alias("visits"),
        F.hll_sketch_agg("member_id", HLL_PRECISION).alias("members"),
        F.hll_sketch_agg(url_hash, HLL_PRECISION).alias("urls"),
    )
    overall_sketch = F.hll_union_agg("members").over(Window.partitionBy("topic"))
    sketches = weekly_sketches.withColumn("overall_members", overall_sketch)
    return sketches.withColumns(
        {
            name: F.hll_sketch_estimate(name)
            for name in ("members", "urls", "overall_members")
        }
    )


def find_heavy_hitters(logs: Mapping[str, DataFrame], min_share: float) -> DataFrame:
    """Find all members with at least ``min_share`` of a log's rows, ignoring null member IDs.

    Members slightly below the threshold may also be returned because of sketch error.
    """
    error = 3.5 / TRACKED_MEMBERS
    if min_share <= 2 * error:
        raise ValueError(f"shares up to {2 * error:.2%} are within the sketch's error")
    partial_sketches = union_all(
        drop_null_members(log)
        .select("member_id")
        .withColumn("group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            F.lit(name).alias("log_name"),
            F.expr(f"approx_top_k_accumulate(member_id, {TRACKED_MEMBERS})").alias(
                "sketch"
            ),
            F.count("*").alias("log_rows"),
        )
        for name, log in logs.items()
    )
    merged = partial_sketches.groupBy("log_name").agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_MEMBERS})").alias("sketch"),
        F.sum("log_rows").alias("log_rows"),
    )
    # Upper bound on the number of members whose estimate can reach the threshold.
    max_candidates = min(int(1 / (min_share - 2 * error)) + 1, TRACKED_MEMBERS)
    top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
    estimates = merged.select(
        "log_name", top_k.alias("member_id", "estimated_rows"), "log_rows"
    )
    return estimates.filter(
        F.col("estimated_rows") >= F.col("log_rows") * (min_share - error)
    )


def bounded_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC from a histogram, with bounds guaranteed to contain the exact value.

    Only pairs within the same bin have an unknown order. Bin boundaries are quantiles of the
    churners' scores, and each boundary value gets its own bin. Regardless of ties or skew, a bin
    with mixed scores therefore holds about 1/512 of the churners, which caps the interval width.
    """
    num_bins = 2**AUC_BIN_BITS
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_bins}D' for i in range(1, num_bins))})"
    )
    churner_score = F.when(F.col("churn") == 1, F.col("score"))
    quantiles = F.percentile_approx(churner_score, probabilities, 4 * num_bins)
    bounds = scored.groupBy(*by).agg(quantiles.alias("cuts"))
    joined = lookup_join(
        scored, bounds, by, spread_by="member_id", max_broadcast_rows=10_000
    )
    histogram = (
        _with_bin(joined)
        .groupBy(*by, "bin")
        .agg(
            F.count_if(F.col("churn") == 1).alias("positives"),
            F.count_if(F.col("churn") == 0).alias("negatives"),
            (F.min("score") < F.max("score")).alias("is_mixed"),
        )
    )
    descending_window = Window.partitionBy(*by).orderBy(F.desc("bin"))
    ambiguous_pairs = F.when(
        F.col("is_mixed"), F.col("positives").cast("double") * F.col("negatives")
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    estimate = metrics.area_under_roc()
    margin = F.try_divide(zero_if_null(F.sum(ambiguous_pairs)) / 2, total_pairs)
    points = histogram.withColumn(
        "true_positives", F.sum("positives").over(descending_window)
    )
    return points.groupBy(*by).agg(
        *metrics.class_sizes(),
        estimate.alias("roc_auc"),
        (estimate - margin).alias("auc_low"),
        F.when(estimate + margin > 1, 1.0)
        .otherwise(estimate + margin)
        .alias("auc_high"),
    )


def _with_bin(df: DataFrame) -> DataFrame:
    """Bin ``score`` by binary search on ``cuts``: even bins lie between boundaries, odd on them."""
    num_below = F.col("below")
    df = df.withColumn("below", F.lit(0))
    for bit in reversed(range(AUC_BIN_BITS)):
        is_below = F.get("cuts", num_below + (2**bit - 1)) < F.col("score")
        df = df.withColumn("below", num_below + F.when(is_below, 2**bit).otherwise(0))
    is_boundary = F.get("cuts", num_below).eqNullSafe(F.col("score"))
    return df.withColumn("bin", 2 * num_below + is_boundary.cast("int"))
