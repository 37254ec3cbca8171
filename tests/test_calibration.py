"""Test isotonic calibration against its closed-form solution."""

from fractions import Fraction

import pytest

from staymark.operators import calibration
from staymark.plans.sweeps import isotonic_score_calibration
from tests.support import assert_same_rows, read_pandas


def reference_isotonic_fit(scores):
    """Compute isotonic steps from the max-min of mean churn over intervals covering each score."""
    counts = (
        scores.groupby("score").churn.agg(members="size", churners="sum").reset_index()
    )
    members, churners = (
        [0, *counts[name].cumsum().tolist()] for name in ("members", "churners")
    )
    fitted = [Fraction(0)] * len(counts)
    for start in range(len(counts)):
        min_mean = Fraction(1)
        for end in reversed(range(start, len(counts))):
            mean = Fraction(
                churners[end + 1] - churners[start], members[end + 1] - members[start]
            )
            min_mean = min(min_mean, mean)
            fitted[end] = max(fitted[end], min_mean)
    return [
        (
            step.score.min(),
            step.score.max(),
            sum(step.members),
            sum(step.churners),
            float(value),
        )
        for value, step in counts.assign(fitted=fitted).groupby("fitted")
    ]


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_multilevel_pooling_matches_reference_fit(spark, request, monkeypatch, tables):
    monkeypatch.setattr(calibration, "SLICES_PER_MERGE", 2)
    data_dir = request.getfixturevalue(tables)
    expected = [
        (config_id, step_no, *step)
        for config_id, scores in read_pandas(data_dir, "sweep_scores").groupby(
            "config_id"
        )
        for step_no, step in enumerate(reference_isotonic_fit(scores), start=1)
    ]
    assert_same_rows(isotonic_score_calibration(spark, data_dir).collect(), expected)
