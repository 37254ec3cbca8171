"""Test the distributed trainer's guarantees and compare it with a single-machine reference."""

from dataclasses import replace

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from staymark.models import boosting, histograms, top_k
from staymark.models.binning import learn_bins
from staymark.models.boosting import boost
from staymark.models.forest import (
    NO_SPLIT,
    Booster,
    SparseEntries,
    SplitDecisions,
    Forest,
    sort_key,
)
from staymark.models.growth import FitSpec, FitState
from staymark.models.settings import DEFAULT_GRID, TreeSettings, sample_configs
from staymark.models.shipping import BroadcastWorker
from staymark.models.storage import read_boosters, tree_table
from staymark.models.training import TrainingSet
from staymark.operators.frames import small_table
from staymark.sources.stored import StoredTable
from staymark.sources.tables import read_training_bundle
from tests.support import (
    pairwise_auc,
    session_settings,
    stopped_at_commit,
    write_tables,
)

NUM_MEMBERS = 600
_rng = np.random.default_rng(5)
# Feature 0 can be negative and is always present; the others are sparse, and the last is constant.
VALUES = np.column_stack(
    [
        _rng.integers(-4, 5, NUM_MEMBERS),
        _rng.poisson(0.7, NUM_MEMBERS),
        _rng.random(NUM_MEMBERS) * (_rng.random(NUM_MEMBERS) < 0.5),
        _rng.poisson(3, NUM_MEMBERS) * 1000,
        np.ones(NUM_MEMBERS),
    ]
)
CHURN = (
    _rng.random(NUM_MEMBERS) < 0.1 + 0.3 * (VALUES[:, 0] < -1) + 0.4 * VALUES[:, 2]
).astype(int)
FOLD = np.arange(NUM_MEMBERS) % 3 + 1
_present = (VALUES != 0) | (np.arange(VALUES.shape[1]) == 0)
CELLS = SparseEntries(NUM_MEMBERS, *np.nonzero(_present), VALUES[_present])

SUBSAMPLED_SETTINGS = TreeSettings(
    trees=12, max_depth=3, subsample=0.7, colsample_bytree=0.6
)
MIXED_FITS = [
    FitSpec(SUBSAMPLED_SETTINGS),
    FitSpec(SUBSAMPLED_SETTINGS, seed=1),
    FitSpec(replace(SUBSAMPLED_SETTINGS, max_depth=2), held_out=1, patience=3),
    FitSpec(SUBSAMPLED_SETTINGS, held_out=2, patience=50),
    FitSpec(SUBSAMPLED_SETTINGS, without=(0,), only=(0, 1, 3, 4)),
]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [
        (
            i,
            int(CHURN[i]),
            int(FOLD[i]),
            {int(f): VALUES[i, f] for f in np.flatnonzero(mask)},
        )
        for i, mask in enumerate(_present)
    ]
    return small_table(
        spark, rows, "member_id long, churn int, fold int, features map<int,double>"
    )


@pytest.fixture(scope="module")
def fitted(vectors):
    return boost(vectors, MIXED_FITS)


def reference_boosting(fit, candidate_splits):
    """Fit greedy trees recursively on dense float arrays and return predicted probabilities."""
    settings = fit.settings
    train_mask = FOLD != fit.held_out
    odds = CHURN[train_mask].sum() / (1 - CHURN[train_mask]).sum()
    weight = np.where((CHURN == 1) & fit.balanced, 1 / odds, 1.0) * train_mask
    margin = np.full(NUM_MEMBERS, 0.0 if fit.balanced else np.log(odds))

    def evaluate_leaf(mask, gradient, hessian):
        grad_sum = gradient[mask].sum()
        thresholded_grad = np.sign(grad_sum) * max(
            abs(grad_sum) - settings.reg_alpha, 0
        )
        value = -thresholded_grad / (hessian[mask].sum() + settings.reg_lambda)
        return value, -value * thresholded_grad

    def grow_tree(mask, depth, *grad_hess):
        value, score = evaluate_leaf(mask, *grad_hess)
        best_gain, best_children = max(settings.gamma, 1e-6), None
        for feature, threshold in candidate_splits if depth else []:
            goes_right = VALUES[:, feature] > threshold
            children = (mask & ~goes_right, mask & goes_right)
            gain = (
                sum(evaluate_leaf(child, *grad_hess)[1] for child in children) - score
            )
            min_hessian_sum = min(grad_hess[1][child].sum() for child in children)
            if gain > best_gain and min_hessian_sum >= settings.min_child_weight:
                best_gain, best_children = gain, children
        if best_children is None:
            return value * mask
        return sum(grow_tree(child, depth - 1, *grad_hess) for child in best_children)

    for _ in range(settings.trees):
        probs = 1 / (1 + np.exp(-margin))
        grad_hess = (weight * (probs - CHURN), weight * probs * (1 - probs))
        tree_output = grow_tree(
            np.ones(NUM_MEMBERS, bool), settings.max_depth, *grad_hess
        )
        margin += settings.learning_rate * tree_output
    return 1 / (1 + np.exp(-margin))


def assert_same_fits(actual, expected):
    for state, expected_state in zip(actual, expected, strict=True):
        assert state.hits == expected_state.hits
        np.testing.assert_equal(
            tuple(state.booster.forest), tuple(expected_state.booster.forest)
        )


def test_predictions_match_reference_boosting(vectors):
    base_settings = TreeSettings(learning_rate=0.3, max_depth=3, trees=5)
    fits = [
        FitSpec(TreeSettings(trees=4)),
        FitSpec(base_settings),
        FitSpec(replace(base_settings, reg_lambda=3, reg_alpha=0.5), held_out=2),
        FitSpec(replace(base_settings, gamma=2.0, min_child_weight=8), balanced=False),
        FitSpec(replace(base_settings, max_depth=1, trees=14)),
    ]
    candidate_splits = list(zip(*learn_bins(vectors, NUM_MEMBERS), strict=True))
    for fit, state in zip(fits, boost(vectors, fits), strict=True):
        expected = reference_boosting(fit, candidate_splits)
        np.testing.assert_allclose(
            state.booster.probabilities(CELLS), expected, atol=1e-4
        )


def test_leaf_values_match_newton_steps(vectors):
    settings = TreeSettings(learning_rate=0.5, trees=6)
    [state] = boost(vectors, [FitSpec(settings, balanced=False)])
    intercept, forest = state.booster
    leaves = list(map(SplitDecisions(CELLS, [forest.splits]).leaves, forest.splits))
    for tree in range(forest.size):
        probs = Booster(intercept, forest.trees(0, tree)).probabilities(CELLS)
        gradient = np.bincount(leaves[tree], probs - CHURN, 16)
        hessian = np.bincount(leaves[tree], probs * (1 - probs), 16)
        np.testing.assert_allclose(
            forest.value[tree], -0.5 * gradient / (hessian + 1), atol=1e-4
        )


def test_fits_are_independent_of_partitioning_and_batching(
    spark, vectors, fitted, monkeypatch
):
    for name, value in {
        "MIN_MEMBERS_TIMES_FITS_PER_SHARD": 500,
        "MIN_MEMBERS_PER_SHARD": 200,
        "MERGE_FAN_IN": 2,
        "REPLAYED_TREES": 3,
        "MAX_HISTOGRAM_CELLS": 700,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        assert_same_fits(boost(vectors.orderBy(F.rand(1)), MIXED_FITS), fitted)


def test_fit_on_150_000_topics_scales_with_nonzero_entries(
    spark, tmp_path, monkeypatch
):
    labels = [(member, None, member % 2, 0) for member in range(2_000)]
    topics = [(i % 2_000, f"{i:06}") for i in range(150_000)]
    topics += [(member, f"leaving{member % 6}") for member in range(1, 2_000, 2)]
    visits = [
        (member, f"https://a.test/{topic}", None, None, None)
        for member, topic in topics
    ]
    data_dir = write_tables(tmp_path, web_visits=visits, churn_labels=labels)
    bundle = read_training_bundle(spark, data_dir)
    training = TrainingSet.of(bundle)
    gather = boosting._TrainingTable._gather_by_fit
    sizes = []

    def gather_spy(table, sums, steps):
        sizes.append(sums.agg(F.sum(F.length("sums") / F.col("width"))).first()[0] // 3)
        assert len(cloudpickle.dumps(table._bins)) < 20_000
        return gather(table, sums, steps)

    monkeypatch.setattr(boosting._TrainingTable, "_gather_by_fit", gather_spy)
    scores = training.fit(TreeSettings(trees=1, max_depth=5)).score(bundle).toPandas()
    assert pairwise_auc(scores.churn, scores.churn_probability) == 1
    num_entries = training.vectors.agg(F.sum(F.size("features"))).first()[0]
    assert len(sizes) == 5
    assert training.vocabulary.width > 300_000 and max(sizes) <= num_entries


@pytest.mark.parametrize("size", [50, 10**12])
def test_dense_and_sparse_cell_sums_match(size):
    inputs = [([7, 3, 7], [1, 2, 3]), ([3, 49], [-2, 5])]
    entries = [(np.array(cells), np.array([values])) for cells, values in inputs]
    np.testing.assert_equal(histograms._sum_by_cell(entries, size), ([7, 49], [[4, 5]]))


@pytest.mark.parametrize(
    "members", [3, histograms.BLOCK_ROWS, 2 * histograms.BLOCK_ROWS + 1]
)
@pytest.mark.parametrize(
    ("margin", "churn", "gradient", "curvature"),
    [(50.0, 0, 1, 0), (-50.0, 1, -1, 0), (0.0, 1, -0.5, 0.25)],
)
def test_packing_preserves_extreme_sums(members, margin, churn, gradient, curvature):
    row = {
        "member_id": 0,
        "churn": churn,
        "fold": 0,
        "lottery": 0,
        "lane": 0,
        "lanes": 1,
    }
    row |= {"bins": np.int32(0).tobytes(), "margins": np.float64(margin).tobytes()}
    trees = Forest.blank(0, 1), np.empty(0, complex)
    step = histograms.Step(
        vars(TreeSettings()), 0.0, 1.0, None, (), None, 0, 1, None, *trees
    )
    tasks = histograms.HistogramTasks(
        histograms.Bins(np.zeros(1, np.int32), np.zeros(1)), max_cells=100
    )

    partials = tasks.sum_gradients(
        [pa.RecordBatch.from_pylist([row] * members)], {0: step.plain()}
    )
    [(_, sums, _)] = histograms._decode_sums(tasks.merge_sums(partials))
    scaled_count = members * histograms.QUANTIZATION_SCALE
    assert sums.tolist() == [
        [0, 1],
        [gradient * scaled_count] * 2,
        [curvature * scaled_count] * 2,
    ]


@pytest.mark.parametrize("depth", [0, 1, 4, 8, 9])
def test_tree_traversal_matches_reference_loop(depth):
    rng = np.random.default_rng(depth)
    shape = (2, 2**depth - 1)
    features = rng.integers(NO_SPLIT, 7, shape)
    thresholds = rng.integers(-2, 3, shape) / 2
    values = dict(
        zip(zip(CELLS.row, CELLS.feature, strict=True), CELLS.value, strict=True)
    )

    def find_leaf(tree, member):
        node = 0
        for _ in range(depth):
            value = values.get((member, features[tree, node]), -np.inf)
            node = 2 * node + 1 + (value > thresholds[tree, node])
        return node - shape[1]

    splits = sort_key(features, thresholds)
    expected = [
        [find_leaf(tree, member) for member in range(NUM_MEMBERS)] for tree in (0, 1)
    ]
    assert SplitDecisions(CELLS, [splits]).leaves(splits).tolist() == expected


def test_broadcast_object_is_not_captured_in_task_closures(spark):
    class SquareLookup:
        table = np.arange(100_000) ** 2

        def look_up(self, batches, offset):
            for batch in batches:
                yield pa.record_batch(
                    {"id": self.table[batch["id"].to_numpy() + offset]}
                )

    worker = BroadcastWorker(spark, SquareLookup())
    for offset in (0, 7):
        task = worker.task("look_up", offset)
        squares = spark.range(5).mapInArrow(task, "id long").collect()
        assert [row.id for row in squares] == [(i + offset) ** 2 for i in range(5)]
        assert len(cloudpickle.dumps(task)) < 5_000
        worker.release()


def test_feature_mask_accepts_indices_and_ranges():
    mask = histograms._positions_to_mask(
        [0, range(2, 4), range(5, 5), range(6, 99, 2), 50], features=9
    )
    assert np.flatnonzero(mask).tolist() == [0, 2, 3, 6, 8]


def test_clearing_cache_before_each_pass_does_not_change_fits(
    spark, vectors, fitted, monkeypatch
):
    original_step = FitState.step

    def clear_cache_and_step(state):
        spark.catalog.clearCache()
        return original_step(state)

    monkeypatch.setattr(FitState, "step", clear_cache_and_step)
    monkeypatch.setattr(boosting, "REPLAYED_TREES", 4)
    assert_same_fits(boost(vectors, MIXED_FITS[:1]), fitted[:1])


@pytest.mark.parametrize("cores", [1, 8, 4000])
@pytest.mark.parametrize("members", [2, 10**6, 10**10])
def test_always_chooses_multiple_shards_of_bounded_size(members, cores):
    num_shards = boosting.choose_shard_count(members, 120, cores)
    assert num_shards >= 2
    assert 1 <= members / num_shards <= 10**6


def test_resume_from_checkpoint_yields_same_trees(
    spark, vectors, fitted, tmp_path, monkeypatch
):
    monkeypatch.setattr(boosting, "PASSES_PER_SAVE", 5)
    with stopped_at_commit("progress", skip=1):
        boost(vectors, MIXED_FITS, StoredTable(spark, tmp_path / "progress"))
    checkpoint = StoredTable(spark, tmp_path / "progress")
    assert checkpoint.notes["fits"][0]["levels"] == 5

    monkeypatch.setattr(boosting, "PASSES_PER_SAVE", 7)
    assert_same_fits(boost(vectors, MIXED_FITS, checkpoint), fitted)
    assert checkpoint.notes["fits"][0]["levels"] == 33


def test_held_out_labels_do_not_leak_into_trees(vectors, fitted):
    flipped_churn = F.when(F.col("fold") == 2, 1 - F.col("churn")).otherwise(
        F.col("churn")
    )
    [state] = boost(vectors.withColumn("churn", flipped_churn), [MIXED_FITS[3]])
    np.testing.assert_equal(tuple(state.forest), tuple(fitted[3].forest))


def test_early_stopping_uses_held_out_precision(fitted):
    for state in fitted[2:4]:
        fit = state.fit
        rows = np.flatnonzero(FOLD == state.fit.held_out)
        for num_trees, hits in enumerate(state.hits, start=1):
            scores = Booster(
                state.intercept, state.forest.trees(0, num_trees)
            ).probabilities(CELLS)
            top_rows = rows[np.argsort(-scores[rows], kind="stable")[: state.top_k]]
            assert hits == CHURN[top_rows].sum()
        assert state.booster.forest.size == np.argmax(state.hits) + 1
        assert len(state.hits) == min(
            fit.settings.trees, state.kept_trees + fit.patience
        )
    assert len(fitted[2].hits) < SUBSAMPLED_SETTINGS.trees


def test_top_quartile_hits_are_exact_on_large_fold(spark):
    num_members = 48_000
    hash_cols = [
        F.pmod(F.xxhash64("id", F.lit(size)), F.lit(size)) for size in (9, 50, 90)
    ]
    df = spark.range(num_members).select(
        (F.col("id") * 7919 - 10**6).alias("member_id"),
        (hash_cols[2] < 3 * hash_cols[0] + hash_cols[1] / 2).cast("int").alias("churn"),
        (F.col("id") % 2).cast("int").alias("fold"),
        F.create_map(F.lit(0), hash_cols[0] * 1.0, F.lit(1), hash_cols[1] * 1.0).alias(
            "features"
        ),
    )
    [state] = boost(
        df, [FitSpec(TreeSettings(trees=3, max_depth=2), held_out=1, patience=50)]
    )

    fold = df.where("fold = 1").orderBy("member_id").toArrow().combine_chunks()
    entries = SparseEntries.from_maps(fold["features"].chunk(0))
    churn = fold["churn"].to_numpy()
    assert (state.top_k, len(state.hits)) == (num_members // 8, 3)
    for num_trees, hits in enumerate(state.hits, start=1):
        scores = Booster(
            state.intercept, state.forest.trees(0, num_trees)
        ).probabilities(entries)
        assert hits == churn[np.argsort(-scores, kind="stable")[: state.top_k]].sum()


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1),
        st.tuples(st.integers(-3, 3), st.booleans()),
        min_size=1,
    ),
    st.integers(0),
)
def test_top_k_search_matches_full_sort(members, raw_k):
    k = raw_k % len(members) + 1
    ids = np.array(list(members))
    margins, churn = np.array(list(members.values())).T
    search = top_k.TopKSearch.start(k, margins[None])
    while search.open_places:
        partial_counts = [
            search.count(margins[i::2], ids[i::2], churn[i::2]) for i in (0, 1)
        ]
        search = search.narrowed(top_k.merge_counts(*partial_counts))
    assert search.hits == churn[np.lexsort((ids, -margins))[:k]].sum()


def test_sampling_respects_seed_and_settings(fitted):
    baseline, reseeded, *_, restricted = [state.forest for state in fitted]
    assert not np.array_equal(baseline.value, reseeded.value)
    assert not {0, 2} & set(restricted.feature.ravel())
    assert all(
        len(set(tree_features) - {-1}) <= 3 for tree_features in baseline.feature
    )
    total_hessian = (1 - CHURN).sum() * 2 * 0.25
    assert baseline.cover.sum(axis=1).mean() == pytest.approx(
        0.7 * total_hessian, rel=0.06
    )


def test_contributions_sum_to_margin(fitted):
    forest = fitted[0].forest
    margins = forest.margins(SplitDecisions(CELLS, [forest.splits]))
    base_value = (
        (forest.value * forest.cover).sum(axis=1) / forest.cover.sum(axis=1)
    ).sum()
    features, contribs = forest.contributions(CELLS)
    np.testing.assert_allclose(contribs.sum(axis=1) + base_value, margins, atol=1e-12)
    assert not contribs[:, features == -1].any()


def test_booster_storage_round_trip_is_lossless(spark, fitted):
    boosters = {str(i): state.booster for i, state in enumerate(fitted)}
    np.testing.assert_equal(
        read_boosters(tree_table(spark, boosters).repartition(3)), boosters
    )


def test_rejects_single_class_labels(vectors):
    with pytest.raises(ValueError, match="both classes"):
        boost(vectors.where("churn = 0"), [FitSpec()])


def test_sampled_configs_are_distinct_grid_points():
    points = {
        tuple(config[name] for name in DEFAULT_GRID) for config in sample_configs(1000)
    }
    assert len(points) == 576
    assert sample_configs() == sample_configs() != sample_configs(seed=1)
    assert [config["config_id"] for config in sample_configs()] == list(range(1, 13))


@pytest.mark.parametrize("setting", ["max_depth", "subsample", "gamma", "trees"])
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        TreeSettings(**{setting: -1})
