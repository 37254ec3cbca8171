"""Test that boosting passes add little overhead beyond histogram aggregation."""

from unittest.mock import Mock

import pytest

from staymark.models import boosting
from staymark.models.growth import FitSpec
from staymark.models.settings import TreeSettings
from tests.test_boosting import assert_same_fits


@pytest.fixture
def table(spark):
    return spark.range(600).selectExpr(
        "id AS member_id",
        "int(id * 7 % 13 < id % 9) AS churn",
        "map(0, double(id % 9), 1499, double(id % 50)) AS features",
    )


def test_passes_skip_query_planning_and_recover_from_block_loss(table, monkeypatch):
    fits = [FitSpec(TreeSettings(trees=3, max_depth=2))]
    map_spy = Mock(wraps=type(table).mapInArrow)
    monkeypatch.setattr(type(table), "mapInArrow", lambda *args: map_spy(*args))
    baseline = boosting.boost(table, fits)
    assert map_spy.call_count == 1

    original_splits = boosting._TrainingTable._splits

    def unpersist_and_find_splits(training_table, steps):
        training_table._blocks.unpersist(blocking=True)
        return original_splits(training_table, steps)

    monkeypatch.setattr(boosting._TrainingTable, "_splits", unpersist_and_find_splits)
    monkeypatch.setattr(boosting, "REPLAYED_TREES", 2)
    assert_same_fits(boosting.boost(table, fits), baseline)


@pytest.mark.parametrize(
    ("members", "fits", "grid"),
    [
        (120_000, 120, (2, 6)),
        (260_000, 120, (6, 2)),
        (1_200_000, 120, (12, 1)),
        (900, 1, (2, 1)),
    ],
)
def test_task_grid_partitions_fits_to_avoid_small_shards(members, fits, grid):
    assert boosting.plan_task_grid(members, fits, cores=12) == grid


def test_ten_fits_on_moderate_vocabulary_avoid_shuffle(table, monkeypatch):
    monkeypatch.setattr(boosting, "MIN_SHARDS", 8)
    monkeypatch.delattr(boosting._TrainingTable, "_gather_by_fit")
    states = boosting.boost(
        table, [FitSpec(TreeSettings(trees=1), seed) for seed in range(10)]
    )
    assert [state.finished_trees for state in states] == [1] * 10


def test_margins_are_cached_when_replay_cost_reaches_threshold(table, monkeypatch):
    fits = [FitSpec(TreeSettings(trees=9, max_depth=2))]
    replayed_tree_counts = []
    baseline = boosting.boost(table, fits)
    original_splits = boosting._TrainingTable._splits

    def splits_spy(training_table, steps):
        replayed_tree_counts.append(steps[0].finished.size)
        return original_splits(training_table, steps)

    monkeypatch.setattr(boosting._TrainingTable, "_splits", splits_spy)
    monkeypatch.setattr(boosting, "REPLAYED_MEMBERS_TIMES_TREES", 3_000)
    assert_same_fits(boosting.boost(table, fits), baseline)
    assert max(replayed_tree_counts) == 3
