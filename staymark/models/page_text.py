"""Churn risk from the text of the pages that members visit.

A word's score is the smoothed log-odds of its readers churning. Scores are averaged over each page's
words, then over each member's visits. Text is tokenized once per distinct page, and members are
joined to pages on a text hash, so no member-by-word table is ever built.

Word weights are fitted separately on two folds of members. The final logistic model is trained on
out-of-fold scores, which prevents a member's own label from leaking into their features.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.functions.numbers import zero_if_null, sum_where
from staymark.functions.text import page_text, extract_words
from staymark.models.folds import ClassCounts
from staymark.models.linear import fit_logistic
from staymark.operators.frames import lookup_join
from staymark.sources.workspace import materialize

FOLDS = (0, 1)
# Smoothing pseudo-count: each word starts with this many readers at the average churn rate.
PRIOR_READERS = 10.0
# Scores are summed as decimals, so that identical visits give exactly equal scores.
_EXACT_DECIMAL = "decimal(12, 9)"


def text_churn_scores(
    train_visits: DataFrame,
    train_labels: DataFrame,
    visits: DataFrame,
    roster: DataFrame,
) -> DataFrame:
    """Fit on the training visits and labels, then score each ``roster`` member from ``visits``."""
    train_counts = _count_page_visits(train_visits)
    train_words = materialize(_tokenize_pages(train_visits))
    weights = _word_weights(train_counts, train_words, train_labels)
    train_df = _with_text_scores(train_labels, train_counts, train_words, weights)
    out_of_fold_score = F.when(_member_fold() == 0, F.col("leaning_1")).otherwise(
        F.col("leaning_0")
    )
    train_df = train_df.withColumn("leaning", out_of_fold_score)

    log_visits = F.log1p("visits_with_text")
    features = [F.col("leaning"), log_visits, F.col("leaning") * log_visits]
    probability = fit_logistic(train_df, features, "churn", standardize=True)

    scored_df = _with_text_scores(
        roster, _count_page_visits(visits), _tokenize_pages(visits), weights
    )
    return scored_df.withColumn(
        "leaning", (F.col("leaning_0") + F.col("leaning_1")) / 2
    ).select("member_id", "visits_with_text", probability.alias("churn_probability"))


def _with_text(visits: DataFrame) -> DataFrame:
    has_text = (F.col("title") != "") | (F.col("description") != "")
    valid_visits = visits.filter(F.col("member_id").isNotNull() & has_text)
    return valid_visits.select("member_id", page_text().alias("text"))


def _count_page_visits(visits: DataFrame) -> DataFrame:
    """Count visits per member and page, returning ``(member_id, page, visits)``."""
    grouped = _with_text(visits).groupBy("member_id", F.xxhash64("text").alias("page"))
    return materialize(grouped.agg(F.count("*").alias("visits")))


def _tokenize_pages(visits: DataFrame) -> DataFrame:
    """Return ``(page, word)`` rows; a page without words has one row with a null word."""
    texts = _with_text(visits).select("text").distinct()
    words = F.explode_outer(extract_words("text")).alias("word")
    return texts.select(F.xxhash64("text").alias("page"), words)


def _member_fold() -> Column:
    return F.pmod(F.xxhash64("member_id"), F.lit(len(FOLDS)))


def _word_weights(
    visit_counts: DataFrame, page_words: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``(word, leaning_0, leaning_1)``. Each member's visit weights are normalised to sum to 1."""
    class_counts = ClassCounts.of(labels).require_both_classes()
    totals = visit_counts.groupBy("member_id").agg(F.sum("visits").alias("total"))
    readers = labels.select("member_id", "churn").join(totals, "member_id")
    shares = lookup_join(
        visit_counts, readers, ["member_id"], spread_by="page"
    ).withColumn("share", F.col("visits") / F.col("total"))
    reader_cols = {
        f"readers_{fold}_{churn}": (fold, churn) for fold in FOLDS for churn in (0, 1)
    }
    page_totals = shares.groupBy("page").agg(
        *[
            sum_where(
                (_member_fold() == fold) & (F.col("churn") == churn), "share"
            ).alias(name)
            for name, (fold, churn) in reader_cols.items()
        ]
    )
    by_word = page_words.join(page_totals, "page").groupBy("word")

    def log_lift(fold: int, churn: int) -> Column:
        class_share = class_counts.outside(None, churn) / class_counts.counts.total()
        return F.ln(F.sum(f"readers_{fold}_{churn}") / class_share + PRIOR_READERS)

    log_odds_cols = [
        (log_lift(fold, 1) - log_lift(fold, 0))
        .cast(_EXACT_DECIMAL)
        .alias(f"leaning_{fold}")
        for fold in FOLDS
    ]
    return materialize(by_word.agg(*log_odds_cols))


def _with_text_scores(
    members: DataFrame,
    visit_counts: DataFrame,
    page_words: DataFrame,
    weights: DataFrame,
) -> DataFrame:
    """Add ``visits_with_text`` and both folds' scores, which are 0 for members with no such visits."""
    score_cols = [f"leaning_{fold}" for fold in FOLDS]
    weighted_words = lookup_join(
        page_words, weights, ["word"], spread_by="page", how="left"
    )
    page_scores = weighted_words.groupBy("page").agg(
        *[
            F.avg(zero_if_null(name)).cast(_EXACT_DECIMAL).alias(name)
            for name in score_cols
        ]
    )
    by_member = lookup_join(
        visit_counts, page_scores, ["page"], spread_by="member_id"
    ).groupBy("member_id")
    member_scores = by_member.agg(
        F.sum("visits").alias("visits_with_text"),
        *[
            (
                F.sum(F.col(name) * F.col("visits")).cast("double") / F.sum("visits")
            ).alias(name)
            for name in score_cols
        ],
    )
    return members.join(member_scores, "member_id", "left").fillna(
        0, ["visits_with_text", *score_cols]
    )
