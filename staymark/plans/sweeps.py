"""Jobs that compare the configurations of a hyperparameter sweep using their held-out scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymark.functions.numbers import as_percent
from staymark.operators import calibration, metrics, ranking
from staymark.operators.frames import collect_bounded
from staymark.operators.overlap import MAX_COMPARED_LISTS, list_overlap
from staymark.operators.ranking import DEFAULT_MIN_RECALL
from staymark.operators.reports import write_leaderboard
from staymark.sources.tables import read_table
from staymark.sources.workspace import resolve_output_folder

BY_CONFIG = ["config_id"]


def sweep_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_recall: float = DEFAULT_MIN_RECALL,
) -> DataFrame:
    """Rank the configurations by their best precision, and report the top five."""
    rankings = ranking.rank_configurations(
        _read_held_out_scores(spark, data_dir), [min_recall]
    )
    metric_cols = ["rank", "best_precision", "best_top_n", "threshold", "roc_auc"]
    configs = read_table(spark, data_dir, "sweep_configs")
    leaderboard = rankings.select("config_id", *metric_cols).join(
        configs, "config_id", "left"
    )
    return write_leaderboard(leaderboard, resolve_output_folder(spark, output_dir))


def best_cutoff_by_recall_floor(
    spark: SparkSession,
    data_dir: str,
    min_recall_pcts: Sequence[int] = (5, 10, 20, 50, 100),
) -> DataFrame:
    """Return each configuration's best cutoff at each minimum recall."""
    curve = ranking.precision_curve(_read_held_out_scores(spark, data_dir), BY_CONFIG)
    cutoffs = ranking.best_cutoffs(
        curve, [pct / 100 for pct in min_recall_pcts], BY_CONFIG
    )
    return cutoffs.select(
        "config_id",
        as_percent("min_recall").alias("min_recall_pct"),
        "best_top_n",
        "best_precision",
        "best_recall",
        "threshold",
        "flagged",
    )


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each configuration's exact ROC AUC, both per fold and pooled across folds."""
    scores = _read_held_out_scores(spark, data_dir)
    pooled_auc = metrics.roc_auc(scores, BY_CONFIG).withColumnRenamed(
        "roc_auc", "pooled_auc"
    )
    per_fold_auc = metrics.roc_auc(scores, [*BY_CONFIG, "fold"])
    return per_fold_auc.join(pooled_auc.select("config_id", "pooled_auc"), "config_id")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each configuration's precision-recall curve."""
    return metrics.pr_points(_compute_operating_points(spark, data_dir), BY_CONFIG)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each configuration's ROC curve."""
    return metrics.roc_points(_compute_operating_points(spark, data_dir), BY_CONFIG)


def score_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn across ten score bins per configuration."""
    return calibration.calibration_bands(
        _read_held_out_scores(spark, data_dir), BY_CONFIG
    )


def isotonic_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression from scores to churn probabilities for each configuration."""
    return calibration.isotonic_steps(_read_held_out_scores(spark, data_dir), BY_CONFIG)


def sweep_list_overlap(
    spark: SparkSession, data_dir: str, min_recall: float = DEFAULT_MIN_RECALL
) -> DataFrame:
    """Compute the pairwise overlap between the configurations' outreach lists."""
    scores = _read_held_out_scores(spark, data_dir)
    curve = ranking.precision_curve(scores, BY_CONFIG)
    cutoffs = ranking.best_cutoffs(curve, [min_recall], BY_CONFIG).select(
        "config_id", "threshold"
    )
    thresholds = dict(collect_bounded(cutoffs, MAX_COMPARED_LISTS, "configurations"))
    return list_overlap(scores, thresholds)


def _read_held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sweep_scores")


def _compute_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = metrics.score_counts(_read_held_out_scores(spark, data_dir), BY_CONFIG)
    return metrics.operating_points(counts, BY_CONFIG)
