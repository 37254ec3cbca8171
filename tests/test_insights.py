"""Test the auxiliary models against exact optima, brute-force results and holdout metrics."""

import numpy as np
import pytest

from staymark.plans import insights
from staymark.plans.features_sql import feature_table, topic_counts
from tests.awkward import make_edge_case_tables
from tests.support import pairwise_auc, read_pandas, run_sql_to_pandas, write_tables

ACTIVITY_COUNT_COLUMNS = ["num_app_sessions", "web_visit_count", "claim_count"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fit_reference_logistic(features, labels, weights):
    """Fit L2-regularized logistic regression by Newton's method; return a probability predictor."""

    def add_intercept(rows):
        return np.column_stack([np.ones(len(rows)), rows])

    x = add_intercept(features)
    norm_weights = weights / weights.sum()
    ridge = np.diag([0, *[0.001] * features.shape[1]])
    coefs = np.zeros(x.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ coefs))
        hessian = (x.T * (norm_weights * probs * (1 - probs))) @ x + ridge
        coefs -= np.linalg.solve(
            hessian, x.T @ (norm_weights * (probs - labels)) + ridge @ coefs
        )
    return lambda samples: 1 / (1 + np.exp(-add_intercept(samples) @ coefs))


def with_outcomes(scores_df, data_dir):
    labels = read_pandas(data_dir, "test_churn_labels")
    labeled_scores = scores_df.toPandas().merge(
        labels, on="member_id", validate="one_to_one"
    )
    assert len(labeled_scores.dropna(subset=scores_df.columns)) == len(labels)
    return labeled_scores


def test_logistic_baseline_matches_exact_optimum(spark, data_dir):
    def build_features(pdf):
        return np.column_stack(
            [np.log1p(pdf[ACTIVITY_COUNT_COLUMNS]), pdf.member_tenure_days / 365]
        )

    train_pdf = run_sql_to_pandas(data_dir, f"{feature_table()} WHERE outreach = 0")
    churn = train_pdf.churn.to_numpy()
    predict = fit_reference_logistic(
        build_features(train_pdf), churn, np.where(churn, 1 / churn.mean() - 1, 1)
    )
    test_pdf = run_sql_to_pandas(data_dir, feature_table("test_"))
    expected = dict(
        zip(test_pdf.member_id, predict(build_features(test_pdf)), strict=True)
    )
    scores = dict(insights.logistic_churn_baseline(spark, data_dir).collect())
    assert scores == pytest.approx(expected, abs=1e-7)


def test_weighted_effect_uses_exact_propensity_scores(spark, data_dir):
    members = run_sql_to_pandas(data_dir, feature_table())
    features = np.log1p(members[ACTIVITY_COUNT_COLUMNS]).to_numpy()
    propensity = fit_reference_logistic(
        features, members.outreach.to_numpy(), np.ones(len(members))
    )(features)
    weights = 1 / np.where(members.outreach, propensity, 1 - propensity)

    groups = insights.outreach_weighted_effect(spark, data_dir).collect()
    assert len(groups) == 2
    for group in groups:
        group_mask = members.outreach == group.outreach
        churn = members.churn[group_mask]
        weighted_rate = np.average(churn, weights=weights[group_mask])
        expected = (
            len(churn),
            churn.mean(),
            propensity[group_mask].mean(),
            weighted_rate,
        )
        assert group[1:] == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize(
    "job",
    [
        insights.logistic_churn_baseline,
        insights.outreach_weighted_effect,
        insights.page_text_churn_scores,
    ],
)
def test_rejects_single_class_labels(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, churn_labels=[(1, None, 0, 0), (2, None, 0, 0)])
    with pytest.raises(ValueError, match="both classes"):
        job(spark, data_dir)


def test_segments_converge_to_local_optimum(spark, data_dir):
    members = insights.interest_segments(spark, data_dir).toPandas()
    topic_ratios = run_sql_to_pandas(data_dir, topic_counts())
    profiles = topic_ratios.pivot(
        index="member_id", columns="topic", values="ratio"
    ).fillna(0)
    assert sorted(members.member_id) == list(profiles.index)
    profiles = profiles.loc[members.member_id]
    centroids = profiles.groupby(members.segment.to_numpy()).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(members)), members.segment - 1]

    assert list(centroids.index) == list(range(1, 9))
    np.testing.assert_allclose(members.squared_distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (
        assigned_distances.sum()
        < 0.85 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize("topics", [0, 1, 3, 9])
def test_assigns_one_segment_per_distinct_profile_up_to_limit(spark, tmp_path, topics):
    topic_ids = [*range(topics), *[0] * 50 * topics]
    visits = [
        (i, f"https://a.test/{topic}", None, None, None)
        for i, topic in enumerate(topic_ids)
    ]
    members = insights.interest_segments(
        spark, write_tables(tmp_path, web_visits=visits)
    ).collect()
    assert {row.segment for row in members} == set(range(1, min(topics, 8) + 1))
    assert len({(topic_ids[row.member_id], row.segment) for row in members}) == topics


def test_page_text_predicts_churn(spark, sample_dir):
    members = with_outcomes(
        insights.page_text_churn_scores(spark, sample_dir), sample_dir
    )
    assert 0.6 < pairwise_auc(members.churn, members.churn_probability) < 0.9


def test_equivalent_page_text_produces_identical_scores(spark, tmp_path):
    texts = {
        1: [("Sleep, DIET", None), ("unseen", "words"), (" ", "")],
        2: [(" ", None), ("UNSEEN", "words"), ("sleep, diet", "")],
        3: [("", None)],
        4: [],
    }
    tables = make_edge_case_tables() | {
        "test_web_visits": [(i, None, *text, None) for i in texts for text in texts[i]],
        "test_churn_labels": [(i, None, 0, 0) for i in texts],
    }
    scores_df = insights.page_text_churn_scores(spark, write_tables(tmp_path, **tables))
    first, second, third, fourth = [row[1:] for row in sorted(scores_df.collect())]
    assert first == second != third == fourth
    assert (first[0], third[0]) == (3, 0)


def test_any_spark_classifier_can_be_cross_validated(spark, sample_dir):
    result = insights.random_forest_challenger(spark, sample_dir, folds=3).first()
    assert (
        result.members == (read_pandas(sample_dir, "churn_labels").outreach == 0).sum()
    )
    assert 0.65 < result.roc_auc < 0.9
