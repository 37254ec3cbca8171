"""Rank members, compute precision at each list length and select cutoffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from staymark.functions.numbers import ceil_div, floor_div, zero_if_null
from staymark.operators.frames import alias_columns, explode_rows
from staymark.operators.landmarks import curve_landmarks
from staymark.operators.metrics import area_under_roc, class_sizes, is_flagged
from staymark.operators.running import descending, running_totals, with_position

DEFAULT_MIN_RECALL = 0.1

# Columns of ``best_cutoffs`` used to compare models.
CUTOFF_SUMMARY = (
    "members",
    "churners",
    "roc_auc",
    "best_top_n",
    "best_precision",
    "best_recall",
    "threshold",
)


def risk_order(score_col: str = "score") -> list[Column]:
    """Return the sort keys for all rankings: score descending, ties broken by lowest member ID."""
    return [*descending(score_col), F.col("member_id")]


def precision_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each member's rank ``top_n`` and the precision and recall at that rank.

    ``members`` and ``churners`` are the totals for the member's group.
    """
    df = scored.select(*by, "member_id", "score", "churn")
    sums = {"top_n": F.lit(1), "cumulative_positives": F.col("churn")}
    ranked = running_totals(df, risk_order(), sums, by).withColumnsRenamed(
        {"top_n_total": "members", "cumulative_positives_total": "churners"}
    )
    return _with_rates(ranked)


def aggregate_ties(
    curve: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate a precision curve to one operating point per score, adding any ``extra_aggs``."""
    return curve.groupBy(*by, "score").agg(
        F.sum("churn").alias("positives"),
        F.sum(1 - F.col("churn")).alias("negatives"),
        F.max("cumulative_positives").alias("true_positives"),
        F.max("top_n").alias("flagged"),
        *extra_aggs,
    )


def best_cutoffs(
    curve: DataFrame,
    min_recalls: Sequence[float] = (DEFAULT_MIN_RECALL,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the shortest list with the highest precision for each group and minimum recall.

    If no list meets the minimum recall, all lists are considered. ``threshold`` is the score of
    the list's last member. ``flagged`` and ``flagged_churners`` cover all members at or above it,
    which goes beyond the list if the cutoff splits tied scores. Each row also includes the group's
    size and ``roc_auc``.
    """
    points = aggregate_ties(curve, by, *_best_cutoff_aggregates(min_recalls))
    return _select_cutoffs(
        points, min_recalls, by, [*class_sizes(), area_under_roc().alias("roc_auc")]
    )


def cutoffs_by_group(
    scored: DataFrame, min_recalls: Sequence[float], by: str
) -> DataFrame:
    """Compute ``best_cutoffs`` per group, avoiding the full precision curve where possible."""
    if (landmarks := curve_landmarks(scored, min_recalls, by)) is None:
        return best_cutoffs(precision_curve(scored, [by]), min_recalls, [by])
    points = (
        _with_rates(landmarks)
        .groupBy(by, "score")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "other_wins")
            ],
            *[F.max(name).alias(f"_{name}") for name in ("members", "churners")],
            *alias_columns(
                true_positives=F.max("cumulative_positives"), flagged=F.max("top_n")
            ),
            *_best_cutoff_aggregates(min_recalls),
        )
    )
    members = F.max("_members")
    churners = F.max("_churners")
    positives_above = F.col("true_positives") - F.col("positives") / 2
    concordant_pairs = F.sum(F.col("negatives") * positives_above + F.col("other_wins"))
    roc_auc = F.try_divide(
        concordant_pairs, churners.cast("double") * (members - churners)
    )
    group_aggs = alias_columns(
        members=zero_if_null(members), churners=zero_if_null(churners), roc_auc=roc_auc
    )
    return _select_cutoffs(points, min_recalls, [by], group_aggs)


def rank_configurations(
    sweep_scores: DataFrame,
    min_recalls: Sequence[float] = (DEFAULT_MIN_RECALL,),
    by: str = "config_id",
) -> DataFrame:
    """Compute ``best_cutoffs`` on each configuration's pooled folds, ranked per minimum recall.

    ``rank`` orders by highest precision, then highest AUC, then lowest ``by`` value.
    """
    cutoffs = cutoffs_by_group(sweep_scores, min_recalls, by)
    rank_window = Window.partitionBy("min_recall").orderBy(
        F.desc("best_precision"), F.desc_nulls_last("roc_auc"), by
    )
    return cutoffs.withColumn("rank", F.row_number().over(rank_window).cast("long"))


def get_top_configurations(leaderboard: DataFrame, top_n: int = 1) -> list[Row]:
    """Collect the rows ranked in the ``top_n``, best first. Raise ``ValueError`` if none exist."""
    rows = leaderboard.filter(F.col("rank") <= top_n).collect()
    if not rows:
        raise ValueError("the sweep holds no configuration to choose from")
    return sorted(rows, key=lambda row: row["rank"])


def rank_members(members: DataFrame, threshold: float) -> DataFrame:
    """Add each member's ``rank`` by ``churn_probability``, plus ``threshold`` and ``listed``."""
    ranked = with_position(members, risk_order("churn_probability"), "rank")
    is_listed = is_flagged(threshold, "churn_probability")
    return ranked.withColumns({"threshold": F.lit(threshold), "listed": is_listed})


def outreach_list(scores: DataFrame, threshold: float) -> DataFrame:
    """Return ``(member_id, rank, churn_probability)`` for scores at or above ``threshold``."""
    flagged = scores.filter(is_flagged(threshold)).select("member_id", "score")
    ranked = with_position(flagged, risk_order(), "rank")
    return ranked.select("member_id", "rank", F.col("score").alias("churn_probability"))


def return_on_outreach(curve: DataFrame, gain: int, cost: int) -> DataFrame:
    """Compute the ROI of contacting the top 1% to 100%, assuming all contacted churners stay."""
    contacted = F.col("top_n")
    saved = F.col("cumulative_positives")
    # Range of percentages whose list size, rounded up, equals this member's rank.
    first_pct = floor_div((contacted - 1) * 100, F.col("members")) + 1
    last_pct = floor_div(contacted * 100, F.col("members"))
    return curve.filter(first_pct <= last_pct).select(
        F.explode(F.sequence(first_pct, last_pct).cast("array<int>")).alias("list_pct"),
        *alias_columns(
            contacted=contacted,
            saved=saved,
            precision=F.col("precision_at_n"),
            roi=F.col("precision_at_n") * gain / cost,
            net_gain=saved * gain - contacted * cost,
        ),
    )


def decile_lift(curve: DataFrame) -> DataFrame:
    """Compute each rank decile's churn rate and its lift over the overall churn rate."""
    decile = ceil_div(F.col("top_n") * 10, F.col("members")).cast("int")
    overall_rate = F.max("churners") / F.max("members")
    return curve.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("members"),
        F.sum("churn").alias("churners"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("churn").alias("churn_rate"),
        F.try_divide(F.avg("churn"), overall_rate).alias("lift"),
        F.try_divide(F.max("cumulative_positives"), F.max("churners")).alias(
            "cumulative_recall"
        ),
    )


def _with_rates(points: DataFrame) -> DataFrame:
    true_positives = F.col("cumulative_positives")
    return points.withColumns(
        {
            "precision_at_n": true_positives / F.col("top_n"),
            "recall_at_n": true_positives / F.greatest("churners", F.lit(1)),
        }
    )


def _best_cutoff_aggregates(min_recalls: Sequence[float]) -> list[Column]:
    return [
        F.max(_cutoff_sort_key(recall)).alias(f"_best_{i}")
        for i, recall in enumerate(min_recalls)
    ]


def _select_cutoffs(
    points: DataFrame,
    min_recalls: Sequence[float],
    by: Sequence[str],
    group_aggs: Sequence[Column],
) -> DataFrame:
    """Select the best cutoffs from operating points that include ``_best_cutoff_aggregates``.

    ``group_aggs`` are the aggregate expressions for each group's sizes and AUC.
    """
    recall_by_col = {f"_best_{i}": recall for i, recall in enumerate(min_recalls)}
    groups = points.groupBy(*by).agg(
        *group_aggs,
        *[
            F.max(F.struct(f"{name}.*", "score", "flagged", "true_positives")).alias(
                name
            )
            for name in recall_by_col
        ],
    )
    cutoffs = explode_rows(
        _cutoff_columns(F.col(name), recall) for name, recall in recall_by_col.items()
    )
    return groups.filter(F.col("members") > 0).select(
        *by, "members", "churners", "roc_auc", cutoffs
    )


def _cutoff_sort_key(min_recall: float) -> Column:
    """Build a struct sort key for the cutoff at this row; better cutoffs compare greater."""
    return F.struct(
        (F.col("recall_at_n") >= min_recall).alias("reaches_floor"),
        "precision_at_n",
        (-F.col("top_n")).alias("brevity"),
        "recall_at_n",
    )


def _cutoff_columns(best: Column, min_recall: float) -> list[Column]:
    return alias_columns(
        min_recall=F.lit(float(min_recall)),
        best_top_n=-best.brevity,
        best_precision=best.precision_at_n,
        best_recall=best.recall_at_n,
        threshold=best.score,
        flagged=best.flagged,
        flagged_churners=best.true_positives,
    )
