"""Test that independent steps of a model job run concurrently."""

from threading import Barrier
from unittest.mock import MagicMock

import pytest

from staymark.models import training as training_sets
from staymark.models.training import TrainingSet
from staymark.operators.digests import Digest
from staymark.plans import insights
from staymark.sources.tables import read_training_bundle


class ConcurrencyDetected(Exception):
    """Raised when two steps are running concurrently."""


@pytest.fixture
def meet():
    """Return a stub that waits at a barrier for a second thread, then raises to abort the job."""
    barrier = Barrier(2, timeout=20)

    def wait_and_raise(*_, **__):
        barrier.wait()
        raise ConcurrencyDetected

    return wait_and_raise


@pytest.fixture
def prepared(monkeypatch, meet):
    """Mock the training set so that the next log aggregation is for the scoring population."""
    monkeypatch.setattr(TrainingSet, "of", MagicMock())
    monkeypatch.setattr(Digest, "packed", meet)
    return TrainingSet.of.return_value


def test_uplift_fit_overlaps_log_aggregation(
    spark, empty_dir, prepared, meet, monkeypatch
):
    monkeypatch.setattr(insights, "fit_booster", meet)
    with pytest.raises(ConcurrencyDetected):
        insights.outreach_uplift_scores(spark, empty_dir)


def test_fold_assignment_overlaps_log_aggregation(spark, empty_dir, meet, monkeypatch):
    monkeypatch.setattr(Digest, "packed", meet)
    monkeypatch.setattr(training_sets, "assign_folds", meet)
    with pytest.raises(ConcurrencyDetected):
        TrainingSet.of(read_training_bundle(spark, empty_dir), folds=2)
