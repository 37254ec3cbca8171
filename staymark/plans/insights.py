"""Jobs that fit auxiliary models: baselines, segmentation and outreach treatment effects."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.functions.numbers import zero_if_null
from staymark.functions.times import event_date
from staymark.ml.search import Search
from staymark.models.boosting import fit_booster
from staymark.models.churn_model import probability
from staymark.models.folds import NUM_FOLDS
from staymark.models.forest import Booster
from staymark.models.growth import FitSpec
from staymark.models.linear import fit_logistic
from staymark.models.page_text import text_churn_scores
from staymark.models.segments import segment_profiles, topic_profiles
from staymark.models.settings import SEED, TREES, TreeSettings
from staymark.models.training import TrainingSet, fit_and_digest_concurrently
from staymark.operators import activity, terms
from staymark.operators.digests import Digest
from staymark.operators.features import member_features, model_input
from staymark.operators.frames import concurrently, union_all
from staymark.operators.policies import policy_effects
from staymark.operators.ranking import (
    CUTOFF_SUMMARY,
    DEFAULT_MIN_RECALL,
    best_cutoffs,
    precision_curve,
    risk_order,
)
from staymark.operators.running import with_position
from staymark.operators.vocabulary import Vocabulary
from staymark.sources.schemas import TRAIN
from staymark.sources.stored import store
from staymark.sources.tables import (
    Bundle,
    read_bundle,
    read_scoring_bundle,
    read_table,
    read_training_bundle,
    untreated,
)
from staymark.sources.workspace import materialize, resolve_output_folder

DAYS_PER_YEAR = 365


def logistic_churn_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn on the scoring set with logistic regression, as a baseline for tree models."""
    feature_columns = [*_log_activity_counts(), F.col("tenure_years")]
    train_df = _build_activity_and_tenure_features(
        read_training_bundle(spark, data_dir)
    )
    churn_probability = fit_logistic(train_df, feature_columns, "churn", balanced=True)
    scoring_df = _build_activity_and_tenure_features(
        read_scoring_bundle(spark, data_dir)
    )
    return scoring_df.select("member_id", churn_probability.alias("churn_probability"))


def random_forest_challenger(
    spark: SparkSession,
    data_dir: str,
    min_recall: float = DEFAULT_MIN_RECALL,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Cross-validate a random forest on the sweep's folds, to compare with the best sweep model."""
    training = TrainingSet.of(read_training_bundle(spark, data_dir), folds)
    search = Search(training, {1: RandomForestClassifier(seed=SEED)})
    curve = precision_curve(search.held_out_scores())
    return best_cutoffs(curve, [min_recall]).select(*CUTOFF_SUMMARY)


def page_text_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn on the scoring set from the titles and descriptions of visited pages."""
    return text_churn_scores(
        read_table(spark, data_dir, "web_visits"),
        untreated(read_table(spark, data_dir, "churn_labels")),
        read_table(spark, data_dir, "test_web_visits"),
        read_table(spark, data_dir, "test_churn_labels").select("member_id"),
    )


def interest_segments(
    spark: SparkSession, data_dir: str, segments: int = 8
) -> DataFrame:
    """Cluster members by topic distribution, so that outreach content can be tailored."""
    mentions = terms.topic_mentions(read_table(spark, data_dir, "web_visits"))
    counts = materialize(terms.count_terms(mentions))
    vocabulary = Vocabulary.learn(counts)
    profiles = materialize(topic_profiles(counts, vocabulary))
    return segment_profiles(profiles, vocabulary.sizes[terms.TOPIC], segments).drop(
        "profile"
    )


def outreach_weighted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate churn rates with and without outreach, using inverse propensity weighting."""
    weighted_rate = F.sum(F.col("weight") * F.col("churn")) / F.sum("weight")
    return (
        _add_inverse_propensity_weights(read_bundle(spark, data_dir, TRAIN))
        .groupBy("outreach")
        .agg(
            F.count("*").alias("members"),
            F.avg("churn").alias("churn_rate"),
            F.avg("propensity").alias("mean_propensity"),
            weighted_rate.alias("weighted_churn_rate"),
        )
    )


def outreach_uplift_scores(
    spark: SparkSession, data_dir: str, trees: int = TREES
) -> DataFrame:
    """Rank the scoring set by uplift: the predicted drop in churn probability from outreach.

    Uses an S-learner: one unweighted model is trained on treated and untreated members with
    outreach as a feature, then scores each member with and without outreach. The estimate is
    causal only to the extent that the features account for treatment assignment.
    """
    training = TrainingSet.of(
        read_bundle(spark, data_dir, TRAIN), label_inputs=["outreach"]
    )
    scoring_bundle = read_scoring_bundle(spark, data_dir)
    booster, scoring_digest = fit_and_digest_concurrently(
        partial(_fit_unweighted_booster, training, trees), scoring_bundle
    )
    return _compute_uplift_scores(training, booster, scoring_bundle, scoring_digest)


def _build_digests(spark: SparkSession, bundles: Sequence[Bundle]) -> list[Digest]:
    return concurrently(spark, [partial(Digest.packed, bundle) for bundle in bundles])


def _fit_unweighted_booster(training: TrainingSet, trees: int) -> Booster:
    return fit_booster(
        training.vectors, FitSpec(TreeSettings(trees=trees), balanced=False)
    )


def _compute_uplift_scores(
    training: TrainingSet,
    booster: Booster,
    scoring_bundle: Bundle,
    scoring_digest: Digest,
) -> DataFrame:
    def predict_churn(outreach: int) -> Column:
        return probability(
            booster, model_input(training.vocabulary, outreach=F.lit(outreach))
        )

    scores = member_features(
        scoring_bundle, training.vocabulary, digest=scoring_digest
    ).select(
        "member_id",
        predict_churn(outreach=0).alias("untreated_probability"),
        predict_churn(outreach=1).alias("treated_probability"),
    )
    uplift = F.col("untreated_probability") - F.col("treated_probability")
    return with_position(
        scores.withColumn("uplift", uplift), risk_order("uplift"), "rank"
    )


def outreach_policy_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gain: int = 200,
    cost: int = 50,
    trees: int = TREES,
) -> DataFrame:
    """Estimate the effect of outreach when targeting by current score, churn risk or uplift.

    For each policy and list size, compare the propensity-weighted churn rates of the treated and
    untreated members on the list. The rankings are written to ``policy_rankings``.
    """
    train_bundle = read_bundle(spark, data_dir, TRAIN)
    scoring_bundle = read_scoring_bundle(spark, data_dir)
    members = _add_inverse_propensity_weights(scoring_bundle).select(
        "member_id", "weight", "outreach", "churn"
    )
    train_digest, scoring_digest = _build_digests(spark, [train_bundle, scoring_bundle])

    def score_risk() -> DataFrame:
        training = TrainingSet.of(train_bundle.untreated(), digest=train_digest)
        return training.fit(TreeSettings(trees=trees)).score(
            scoring_bundle, digest=scoring_digest
        )

    def score_uplift() -> DataFrame:
        training = TrainingSet.of(
            train_bundle, label_inputs=["outreach"], digest=train_digest
        )
        return _compute_uplift_scores(
            training,
            _fit_unweighted_booster(training, trees),
            scoring_bundle,
            scoring_digest,
        )

    risk_scores, uplift_scores = concurrently(spark, [score_risk, score_uplift])
    policies = {
        "current": read_table(spark, data_dir, "member_scores"),
        "risk": risk_scores.select("member_id", "churn_probability"),
        "uplift": uplift_scores.select("member_id", "uplift"),
    }
    policy_scores = union_all(
        members.withColumn("policy", F.lit(name)).join(
            scores.toDF("member_id", "value"), "member_id", "left"
        )
        for name, scores in policies.items()
    )
    ranked_df = with_position(policy_scores, risk_order("value"), "rank", by=["policy"])
    rankings = store(
        ranked_df, f"{resolve_output_folder(spark, output_dir)}/policy_rankings"
    )
    return policy_effects(rankings, members.count(), gain, cost)


def _add_inverse_propensity_weights(bundle: Bundle) -> DataFrame:
    """Return the labels with the outreach ``propensity`` and inverse propensity ``weight``."""
    members = materialize(activity.with_row_counts(bundle.churn_labels, bundle.logs))
    propensity = fit_logistic(members, _log_activity_counts(), "outreach")
    weight = 1 / F.when(F.col("outreach") == 1, propensity).otherwise(1 - propensity)
    return members.withColumns({"propensity": propensity, "weight": weight})


def _log_activity_counts() -> list[Column]:
    return [F.log1p(name) for name in activity.ROW_COUNTS.values()]


def _build_activity_and_tenure_features(bundle: Bundle) -> DataFrame:
    tenure_days = F.datediff(event_date(activity.window_end(bundle)), "signup_date")
    members = activity.with_row_counts(bundle.churn_labels, bundle.logs)
    return members.withColumn("tenure_years", zero_if_null(tenure_days / DAYS_PER_YEAR))
