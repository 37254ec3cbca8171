"""Exact ROC and precision-recall metrics for a DataFrame with ``score`` and ``churn`` columns.

Every function takes grouping columns, so one job covers all folds, configurations or segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.functions.numbers import zero_if_null
from staymark.operators.frames import alias_columns
from staymark.operators.running import descending, running_totals

DEFAULT_THRESHOLD = 0.5


def is_flagged(
    threshold: float | Column = DEFAULT_THRESHOLD, score_col: str = "score"
) -> Column:
    """Return whether a member is predicted to churn. The threshold is inclusive."""
    return F.col(score_col) >= threshold


def list_outcome(is_listed: Column) -> list[Column]:
    """Return aggregates for the outreach list's size and the churn rate of its members."""
    return alias_columns(
        outreach_size=F.count_if(is_listed),
        observed_precision=F.avg(F.when(is_listed, F.col("churn"))),
    )


def score_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score; ties are aggregated map-side."""
    return scored.groupBy(*by, "score").agg(
        F.count_if(F.col("churn") == 1).alias("positives"),
        F.count_if(F.col("churn") == 0).alias("negatives"),
    )


def operating_points(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank ``score_counts`` by descending score and add cumulative true and false positives."""
    sums = {
        "point_no": F.lit(1),
        "true_positives": F.col("positives"),
        "false_positives": F.col("negatives"),
    }
    return running_totals(counts, descending("score"), sums, by)


def area_under_roc() -> Column:
    """Return an aggregate that computes ROC AUC over operating points.

    This is the probability that a churner scores higher than a non-churner, with ties counted as
    half. The result is null if either class is absent.
    """
    positives_above = F.col("true_positives") - F.col("positives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum(F.col("negatives") * positives_above), num_pairs)


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``members``, ``churners`` and the exact ``roc_auc`` for each group."""
    points = operating_points(score_counts(scored, by), by)
    return points.groupBy(*by).agg(*class_sizes(), area_under_roc().alias("roc_auc"))


def class_sizes() -> list[Column]:
    """Return the ``members`` and ``churners`` count aggregates over ``score_counts``."""
    return alias_columns(
        members=zero_if_null(F.sum(F.col("positives") + F.col("negatives"))),
        churners=zero_if_null(F.sum("positives")),
    )


def roc_points(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve through every operating point, starting at the origin."""
    return _with_origin(points).select(
        *by,
        "point_no",
        "threshold",
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", "true_positives_total").alias("tpr"),
        F.try_divide("false_positives", "false_positives_total").alias("fpr"),
    )


def pr_points(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the precision-recall curve, starting at precision 1 and recall 0.

    With no churners there are no false negatives, so recall is 1 at every subsequent point.
    """
    num_flagged = F.col("true_positives") + F.col("false_positives")
    recall = F.coalesce(
        F.try_divide("true_positives", "true_positives_total"), F.lit(1.0)
    )
    return _with_origin(points).select(
        *by,
        "point_no",
        "threshold",
        F.coalesce(F.try_divide("true_positives", num_flagged), F.lit(1.0)).alias(
            "precision"
        ),
        F.when(F.col("point_no") > 0, recall).otherwise(0.0).alias("recall"),
    )


def class_report(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Build a classification report, treating 0/0 as 0.

    Reports per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.
    """
    classes = {"no_churn": 0, "churn": 1}
    predicted = is_flagged(threshold).cast("int")
    actual = F.col("churn")
    totals = scored.agg(
        F.count("*").alias("members"),
        F.count_if(predicted == actual).alias("correct"),
        *[
            _class_measures(predicted == label, actual == label).alias(name)
            for name, label in classes.items()
        ],
    )
    no_churn = F.col("no_churn")
    churn = F.col("churn")
    members = F.col("members")
    metrics = ("precision", "recall", "f1")
    undefined = F.lit(None).cast("double")

    def weighted_average(metric: str) -> Column:
        total = no_churn[metric] * no_churn.support + churn[metric] * churn.support
        return zero_if_null(F.try_divide(total, members))

    rows = {
        **{
            name: [F.col(name)[field] for field in (*metrics, "support")]
            for name in classes
        },
        "accuracy": [
            undefined,
            undefined,
            zero_if_null(F.try_divide("correct", members)),
            members,
        ],
        "macro avg": [
            *[(no_churn[metric] + churn[metric]) / 2 for metric in metrics],
            members,
        ],
        "weighted avg": [*[weighted_average(metric) for metric in metrics], members],
    }
    cells = [cell for name, row in rows.items() for cell in (F.lit(name), *row)]
    return totals.select(
        F.stack(F.lit(len(rows)), *cells).alias("row_name", *metrics, "support")
    )


def _class_measures(predicted: Column, actual: Column) -> Column:
    true_positives = F.count_if(predicted & actual)
    num_predicted = F.count_if(predicted)
    support = F.count_if(actual)
    return F.struct(
        zero_if_null(F.try_divide(true_positives, num_predicted)).alias("precision"),
        zero_if_null(F.try_divide(true_positives, support)).alias("recall"),
        zero_if_null(F.try_divide(2 * true_positives, num_predicted + support)).alias(
            "f1"
        ),
        support.alias("support"),
    )


def _with_origin(points: DataFrame) -> DataFrame:
    """Add point 0, with no predicted positives, by duplicating each group's first point."""
    is_real_flags = F.when(F.col("point_no") == 1, F.lit([False, True])).otherwise(
        F.lit([True])
    )
    is_real = F.col("_is_real")
    count_cols = ("point_no", "true_positives", "false_positives")
    return points.withColumn("_is_real", F.explode(is_real_flags)).withColumns(
        {
            "threshold": F.when(is_real, F.col("score")),
            **{name: F.when(is_real, F.col(name)).otherwise(0) for name in count_cols},
        }
    )
