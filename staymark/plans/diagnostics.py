"""Jobs that run data quality checks and feature diagnostics before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.operators import screening
from staymark.operators.activity import (
    ACTIVITY_FEATURES,
    activity_features,
    unpivot_activity_features,
)
from staymark.operators.audit import count_log_defects
from staymark.operators.frames import small_table, union_all
from staymark.plans.features import model_matrix
from staymark.sources.schemas import LOG_TIME_COLUMNS, SPLITS, TRAIN, table_name
from staymark.sources.tables import (
    read_bundle,
    read_scoring_bundle,
    read_table,
    read_training_bundle,
    untreated,
)
from staymark.sources.workspace import materialize


def bundle_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's nulls, duplicates, unlabelled rows, pre-signup rows and inactive members."""
    audits = []
    for split in SPLITS:
        bundle = read_bundle(spark, data_dir, split)
        for name, log in bundle.logs.items():
            defects = count_log_defects(
                log, LOG_TIME_COLUMNS[name], bundle.churn_labels
            )
            audits.append(
                defects.select(F.lit(table_name(split, name)).alias("log_name"), "*")
            )
    return union_all(audits)


def feature_churn_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each feature by its univariate ROC AUC for churn."""
    labels = untreated(read_table(spark, data_dir, "churn_labels"))
    class_counts = labels.agg(
        F.count_if(F.col("churn") == 1), F.count_if(F.col("churn") == 0)
    ).first()
    scores = model_matrix(spark, data_dir).withColumnRenamed("feature_value", "score")
    return screening.class_separation(scores, *class_counts)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations to identify redundant activity features."""
    features = materialize(activity_features(read_training_bundle(spark, data_dir)))
    return screening.compute_correlations(
        unpivot_activity_features(features, ["member_id"]), ACTIVITY_FEATURES
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training and scoring populations."""
    train = unpivot_activity_features(
        activity_features(read_training_bundle(spark, data_dir))
    )
    test = unpivot_activity_features(
        activity_features(read_scoring_bundle(spark, data_dir))
    )
    return _fill_missing_features(screening.compute_drift(train, test))


def outreach_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check covariate balance between treated and untreated members.

    Imbalance suggests that training only on untreated members introduces selection bias.
    """
    features = activity_features(read_bundle(spark, data_dir, TRAIN))
    return _fill_missing_features(
        screening.covariate_balance(unpivot_activity_features(features, ["outreach"]))
    )


def _fill_missing_features(statistics: DataFrame) -> DataFrame:
    """Ensure every activity feature has a row, even if there are no members."""
    rows = [(name,) for name in ACTIVITY_FEATURES]
    features = small_table(statistics.sparkSession, rows, "feature string")
    return features.join(statistics, "feature", "left")
