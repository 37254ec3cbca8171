"""Boosting passes skip the work that cannot change a tree."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staymark.models import boosting, histograms
from staymark.models.blocks import Block
from staymark.models.folds import ClassCounts
from staymark.models.growth import FitSpec, FitState
from staymark.models.settings import TreeSettings
from tests.test_boosting import assert_same_fits

MEMBERS, FEATURES, CUTS = 30_000, 20, 4
BINS = histograms.Bins(
    np.arange(FEATURES, dtype=np.int32).repeat(CUTS),
    np.tile(np.arange(CUTS) * 1.0, FEATURES),
)


@pytest.fixture(scope="module")
def members():
    rng = np.random.default_rng(3)
    bins = (
        rng.integers(0, CUTS, (MEMBERS, FEATURES)) + np.arange(FEATURES) * CUTS
    ).astype("i4")
    present = rng.random(bins.shape) < np.linspace(0.9, 0.02, FEATURES)
    churn_probs = 0.1 + 0.2 * present[:, 17] + 0.1 * bins[:, 0] * present[:, 0]
    return pa.record_batch(
        {
            "member_id": np.arange(MEMBERS),
            "churn": (rng.random(MEMBERS) < churn_probs).astype(int),
            "fold": np.arange(MEMBERS) % 3,
            "lottery": rng.integers(-(2**63), 2**63 - 1, MEMBERS),
            "bins": [
                row[mask].tobytes() for row, mask in zip(bins, present, strict=True)
            ],
            "lane": [0] * MEMBERS,
            "lanes": [1] * MEMBERS,
            "margins": [bytes(8)] * MEMBERS,
        }
    )


@pytest.fixture
def rows_read(monkeypatch):
    row_counts, original_entries = [], Block.entries

    def entries_spy(block, rows):
        row_counts.append(len(rows))
        yield from original_entries(block, rows)

    monkeypatch.setattr(Block, "entries", entries_spy)
    return row_counts


def grow_trees(batch, fit, subtracting=False):
    class_counts = Counter(
        zip(batch["fold"].to_pylist(), batch["churn"].to_pylist(), strict=True)
    )
    state = FitState(fit, ClassCounts(class_counts))
    tasks = histograms.HistogramTasks(BINS, 10**6)
    sides, parent_sums = None, {}
    while not state.is_done:
        step = state.step()._replace(keeps_sums=True)
        steps = {
            0: step._replace(
                sides=sides if subtracting and step.level else None
            ).plain()
        }
        [split_batch] = tasks.choose_splits(
            tasks.sum_gradients([batch], steps), steps, parent_sums
        )
        [row] = split_batch.to_pylist()
        splits = np.frombuffer(row["splits"], histograms.SPLIT)
        state.advance(splits, np.frombuffer(row["ranked"], np.int64))
        sides = splits["cover"].argmin(axis=1)
        parent_sums = {0: row["sums"]}
    return state


def test_histogram_subtraction_reads_only_sampled_rows_of_smaller_children(
    members, rows_read
):
    fit = FitSpec(
        TreeSettings(trees=2, subsample=0.9, colsample_bytree=0.8), held_out=1
    )
    baseline = grow_trees(members, fit)
    baseline_rows_read = sum(rows_read)
    assert baseline_rows_read == pytest.approx(8 * MEMBERS * 0.9 * 2 / 3, rel=0.02)
    rows_read.clear()
    assert_same_fits([grow_trees(members, fit, subtracting=True)], [baseline])
    assert sum(rows_read) < baseline_rows_read * 5 / 8


def test_stored_block_reads_are_zero_copy(members):
    step = FitState(FitSpec(), ClassCounts(Counter({(0, 0): 1, (0, 1): 1}))).step()
    batches = list(
        histograms.HistogramTasks(BINS, 10**6).store_margins(
            [members], {0: step.plain()}
        )
    )
    [(block, _, _)] = histograms._read_blocks(batches, {0: step}, BINS)
    np.testing.assert_equal(tuple(block), tuple(Block.of(members, BINS.feature)[0]))
    buffer = np.frombuffer(batches[0]["content"].buffers()[2], np.uint8)
    for array in (block.lottery, block.holders, *block.tables, *block.columns.values()):
        assert array.flags.aligned and np.shares_memory(array, buffer)


def test_caching_margins_and_collecting_sums_do_not_change_fits(spark, monkeypatch):
    hash_cols = [
        F.pmod(F.xxhash64("id", F.lit(size)), F.lit(size)) for size in (9, 50, 90)
    ]
    df = spark.range(900).select(
        F.col("id").alias("member_id"),
        (hash_cols[2] < 3 * hash_cols[0] + hash_cols[1] / 2).cast("int").alias("churn"),
        (F.col("id") % 2).cast("int").alias("fold"),
        F.create_map(F.lit(0), hash_cols[0] * 1.0, F.lit(1), hash_cols[1] * 1.0).alias(
            "features"
        ),
    )
    fits = [FitSpec(TreeSettings(trees=5, max_depth=2), held_out=1, patience=50)]
    fits.append(FitSpec(TreeSettings(trees=2, max_depth=3)))
    with monkeypatch.context() as scoped_patch:
        scoped_patch.setattr(boosting, "COLLECTED_SHARE", 0)
        scoped_patch.setattr(boosting, "KEPT_SHARE", 0)
        baseline = boosting.boost(df, fits)
    monkeypatch.setattr(boosting, "REPLAYED_MEMBERS_TIMES_TREES", 1)
    monkeypatch.setattr(boosting, "MIN_REPLAYED_TREES", 1)
    monkeypatch.delattr(boosting._TrainingTable, "_gather_by_fit")
    assert_same_fits(boosting.boost(df, fits), baseline)
