"""Approximate jobs that accept a small, known error to avoid a full shuffle or sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.functions.terms import extract_visit_topic
from staymark.functions.times import week_start
from staymark.operators import sketches
from staymark.operators.activity import activity_features, unpivot_activity_features
from staymark.operators.metrics import is_flagged
from staymark.sources.schemas import LOG_TIME_COLUMNS, SPLITS, table_name
from staymark.sources.tables import read_table, read_training_bundle

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def approx_topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct member and page counts for each topic, per week and overall."""
    visits = read_table(spark, data_dir, "web_visits").dropna(subset="event_ts")
    return sketches.weekly_reach(
        visits.withColumns(
            {"topic": extract_visit_topic(), "week_start": week_start("event_ts")}
        )
    )


def approx_heavy_members(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters in each log: shared or automated accounts that would skew the features."""
    table_names = [
        table_name(split, log) for split in SPLITS for log in LOG_TIME_COLUMNS
    ]
    logs = {name: read_table(spark, data_dir, name) for name in table_names}
    return sketches.find_heavy_hitters(logs, min_share)


def approx_sweep_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each configuration's ROC AUC, with guaranteed bounds, to screen a large sweep."""
    return sketches.bounded_auc(
        read_table(spark, data_dir, "sweep_scores"), ["config_id"]
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, pcts: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Profile each activity feature with approximate percentiles, to expose skew and outliers."""
    quantiles = [pct / 100 for pct in pcts]
    values = unpivot_activity_features(
        activity_features(read_training_bundle(spark, data_dir))
    )
    feature_stats = values.groupBy("feature").agg(
        F.count("*").alias("members"),
        F.percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("estimates"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    pct_estimates = F.explode(F.map_from_arrays(F.lit(list(pcts)), "estimates"))
    return feature_stats.select("*", pct_estimates.alias("pct", "estimate")).select(
        "feature", "pct", "members", "estimate", "min_value", "max_value"
    )


def approx_budget_thresholds(
    spark: SparkSession,
    data_dir: str,
    budget_pcts: Sequence[int] = (1, 2, 5, 10, 15, 25, 50),
) -> DataFrame:
    """Estimate the score threshold for each outreach budget without a global sort."""
    scores = read_table(spark, data_dir, "member_scores").dropna(subset="score")
    quantiles = [1 - pct / 100 for pct in budget_pcts]
    thresholds = scores.agg(F.percentile_approx("score", quantiles, QUANTILE_ACCURACY))
    budget_structs = [
        F.struct(
            F.lit(pct).alias("budget_pct"),
            F.count("*").alias("members"),
            F.max(F.col("thresholds")[index]).alias("threshold"),
            F.count_if(is_flagged(F.col("thresholds")[index])).alias("outreach_size"),
        )
        for index, pct in enumerate(budget_pcts)
    ]
    totals = scores.withColumn("thresholds", thresholds.scalar()).agg(
        F.array(*budget_structs).alias("budgets")
    )
    return totals.select(F.inline("budgets")).filter(F.col("members") > 0)
