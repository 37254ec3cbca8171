"""Test that jobs avoid redundant or unnecessarily expensive log aggregation."""

from unittest.mock import Mock

from staymark.models.settings import TreeSettings
from staymark.models.training import TrainingSet
from staymark.operators import digests
from staymark.plans import insights
from staymark.sources.tables import read_training_bundle
from staymark.streaming import rescoring


def test_policy_comparison_aggregates_each_bundle_once(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(digests, "digest_tallies", Mock(wraps=digests.digest_tallies))
    assert insights.outreach_policy_comparison(spark, tiny_dir, trees=1).count() == 300
    assert digests.digest_tallies.call_count == 2


def test_rescoring_aggregates_batch_by_member(spark, tiny_dir, tmp_path, monkeypatch):
    model = TrainingSet.of(read_training_bundle(spark, tiny_dir)).fit(
        TreeSettings(trees=1)
    )
    model.save(spark, f"{tmp_path}/model")
    monkeypatch.setattr(rescoring, "tally_logs", Mock(wraps=digests.tally_logs))
    scores = rescoring.stream_member_rescoring(
        spark, tiny_dir, model_dir=f"{tmp_path}/model"
    )
    assert {
        row.churn_probability - row.batch_probability for row in scores.collect()
    } == {0}
    assert rescoring.tally_logs.call_count == 1
