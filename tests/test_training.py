"""Test the training jobs' held-out accuracy on the sample tables and their persisted outputs."""

import shutil

import pytest
from staymark.models.boosting import boost
from staymark.models.churn_model import ChurnModel
from staymark.models.growth import FitSpec
from staymark.models.settings import TreeSettings
from staymark.models.training import TrainingSet, held_out_scores
from staymark.plans import insights
from staymark.sources.tables import read_bundle, read_training_bundle
from tests.support import (
    pairwise_auc,
    read_stored,
    write_tables,
)


def test_fit_with_threshold_selects_threshold_from_out_of_fold_scores(spark, tiny_dir):
    train_set = TrainingSet.of(read_training_bundle(spark, tiny_dir), folds=3)
    settings = TreeSettings(trees=4)
    model = train_set.fit_with_threshold(min_recall=1.0, settings=settings)
    assert model.fingerprint == train_set.fit(settings).fingerprint

    fits = boost(
        train_set.vectors, [FitSpec(settings, held_out=fold) for fold in (1, 2, 3)]
    )
    scores = held_out_scores(
        train_set.vectors, {(0, f.fit.held_out): f.booster for f in fits}
    )
    assert model.threshold == min(row.score for row in scores.collect() if row.churn)


def test_label_inputs_are_saved_with_model(spark, tmp_path):
    labels = [(member, None, member % 2, member % 2) for member in range(40)]
    bundle = read_bundle(spark, write_tables(tmp_path, churn_labels=labels), "train")
    train_set = TrainingSet.of(bundle, label_inputs=["outreach"])
    train_set.fit(TreeSettings(trees=2)).save(spark, tmp_path / "model")

    scores = ChurnModel.load(spark, tmp_path / "model").score(bundle).toPandas()
    assert pairwise_auc(scores.churn, scores.churn_probability) == 1
    with pytest.raises(ValueError, match="target"):
        train_set.vocabulary.with_label_inputs(["churn"])


def test_policies_rank_all_members_and_agree_at_full_coverage(
    spark, tiny_dir, tmp_path
):
    effects = insights.outreach_policy_comparison(
        spark, tiny_dir, tmp_path, trees=2
    ).toPandas()
    assert len(effects) == 300
    assert (
        len(effects[effects.list_pct == 100].drop(columns="policy").drop_duplicates())
        == 1
    )
    rankings = read_stored(spark, tmp_path / "policy_rankings").toPandas()
    for policy, members in rankings.groupby("policy"):
        members = members.sort_values(["value", "member_id"], ascending=[False, True])
        assert members["rank"].tolist() == list(range(1, effects.list_size.max() + 1))
        [top_half] = effects[
            (effects.policy == policy) & (effects.list_pct == 50)
        ].itertuples()
        treated = members.head(top_half.list_size).query("outreach == 1")
        churn_rate = treated.churn @ treated.weight / treated.weight.sum()
        assert top_half.treated_churn_rate == pytest.approx(churn_rate)
