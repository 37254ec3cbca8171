"""Train many gradient-boosted tree classifiers in shared passes over one distributed table.

Each pass grows every model's current tree by one level, using exact gradients from all its earlier
trees. Tasks aggregate their shard's gradients into histograms, Spark shuffles them by fit, and the
driver collects the chosen splits. Trained sequentially, a sweep of 12 settings x 10 folds x 100
trees would take about 50,000 Spark jobs; shared passes reduce that to about 500. Histograms are
collected to the driver only up to a fixed size, and only to avoid a shuffle or to let the next pass
skip most of the members.

All fits share one binned copy of the members. It stores their running margins and derives from a
recent reliable checkpoint, so losing an executor only requires recomputing a few tasks. If there
are too few members to use every core, the fits are also partitioned into *lanes*, each with its own
copy of the members. The data is cached as an RDD because its blocks are opaque to Spark SQL, which
would plan a query for every pass and copy each block several times before it reached the task.
"""

import logging
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymark.models.binning import assign_bins, learn_bins
from staymark.models.folds import ClassCounts
from staymark.models.forest import Booster
from staymark.models.growth import FitSpec, FitState
from staymark.models.histograms import (
    BLOCKS_SCHEMA,
    SPLIT,
    SPLITS_SCHEMA,
    SUMS_SCHEMA,
    Bins,
    HistogramTasks,
    Steps,
)
from staymark.models.shipping import BroadcastWorker
from staymark.models.storage import read_boosters, tree_table
from staymark.sources.stored import StoredTable
from staymark.sources.workspace import materialize

# Always use multiple shards, and up to one per core if each gets at least this much work.
MIN_SHARDS = 2
MIN_MEMBERS_TIMES_FITS_PER_SHARD = 100_000
# Below this size, allocating and merging histograms costs more than populating them.
MIN_MEMBERS_PER_SHARD = 50_000
# Shards can be large: a task works block by block and emits one histogram per fit at any size.
MAX_MEMBERS_PER_SHARD = 1_000_000
# Approximate limit on non-zero histogram cells per task.
MAX_HISTOGRAM_CELLS = 8_000_000
# Maximum number of partial histograms that a task merges per fit.
MERGE_FAN_IN = 64
# Fractions of MAX_HISTOGRAM_CELLS. Partial histograms are collected instead of shuffled if they are
# within COLLECTED_SHARE in total and COLLECTED_SHARE_PER_FIT for each fit. Merged histograms are
# retained for the next level up to KEPT_SHARE.
COLLECTED_SHARE = 1 / 4
COLLECTED_SHARE_PER_FIT = 1 / 32
KEPT_SHARE = 1 / 8
# Tasks replay each fit's latest trees on every pass. The cached margins are refreshed once both the
# cumulative replay work per task and the number of replayed trees reach these thresholds.
REPLAYED_MEMBERS_TIMES_TREES = 3_000_000
MIN_REPLAYED_TREES = 4
# Checkpoint the margins after this many trees, to limit the replay needed after an executor loss.
REPLAYED_TREES = 20

PASSES_PER_SAVE = 100
PASSES_PER_LOG = 50

log = logging.getLogger(__name__)


def boost(
    vectors: DataFrame, fits: Sequence[FitSpec], checkpoint: StoredTable | None = None
) -> list[FitState]:
    """Train all ``fits`` on ``(member_id, churn, features)`` and an optional ``fold`` column.

    ``vectors`` is read three times, so it should be materialized. If ``checkpoint`` is given, trees
    are saved to it periodically, and a later call with the same input resumes from it.
    """
    if "fold" not in vectors.columns:
        vectors = vectors.withColumn("fold", F.lit(0))
    class_counts = ClassCounts.of(vectors).require_both_classes()
    members = class_counts.counts.total()
    bins = learn_bins(vectors, members, max(fit.settings.quantiles for fit in fits))
    states = [FitState(fit, class_counts) for fit in fits]
    if checkpoint is not None and checkpoint.exists:
        _restore_checkpoint(states, checkpoint)

    table = _TrainingTable(vectors, bins, members, states)
    try:
        passes = 0
        while active := [state for state in states if not state.is_done]:
            if passes % PASSES_PER_LOG == 0:
                log.info("pass %d: %d of %d fits left", passes, len(active), len(fits))
            if passes and passes % PASSES_PER_SAVE == 0 and checkpoint is not None:
                _save_checkpoint(states, checkpoint, vectors)
            table.run_pass()
            passes += 1
    finally:
        table.release()
    return states


def fit_booster(vectors: DataFrame, fit: FitSpec = FitSpec()) -> Booster:
    """Fit a single model."""
    return boost(vectors, [fit])[0].booster


def choose_shard_count(members: int, fits: int, cores: int) -> int:
    """Return the fewest shards needed for parallelism and data size, as each adds shuffle cost."""
    parallelism = min(
        cores, math.ceil(members * fits / MIN_MEMBERS_TIMES_FITS_PER_SHARD)
    )
    return max(MIN_SHARDS, parallelism, math.ceil(members / MAX_MEMBERS_PER_SHARD))


def plan_task_grid(members: int, fits: int, cores: int) -> tuple[int, int]:
    """Return the number of member shards and fit lanes. A pass runs one task for each pair."""
    num_tasks = choose_shard_count(members, fits, cores)
    max_lanes = min(
        num_tasks // max(MIN_SHARDS, members // MIN_MEMBERS_PER_SHARD), fits
    )
    lanes = max(
        (count for count in range(1, max_lanes + 1) if num_tasks % count == 0),
        default=1,
    )
    return num_tasks // lanes, lanes


class _TrainingTable:
    """Sharded, binned training data, with one margin per member for each fit in its lane."""

    def __init__(
        self, vectors: DataFrame, bins: Bins, members: int, states: Sequence[FitState]
    ):
        self._bins, self._growths = bins, states
        self._spark = vectors.sparkSession
        self._members = members
        self._context = self._spark.sparkContext
        self._worker = HistogramTasks(bins, MAX_HISTOGRAM_CELLS)
        self._passes = BroadcastWorker(vectors.sparkSession, self._worker)
        self._shards, lanes = plan_task_grid(
            members, len(states), self._context.defaultParallelism
        )
        self._lanes = lanes
        binned = vectors.select(
            "member_id",
            "churn",
            "fold",
            F.xxhash64("member_id").alias("lottery"),
            assign_bins("features", bins).alias("bins"),
            F.lit(lanes).alias("lanes"),
        ).withColumn("lane", F.explode(F.lit(list(range(lanes)))))
        partition_id = F.pmod(F.hash("member_id"), F.lit(self._shards)) * lanes + F.col(
            "lane"
        )
        partitioned = binned.repartitionById(self._shards * lanes, partition_id)
        self._binned = partitioned.withColumn("margins", F.lit(np.zeros(1).tobytes()))
        self._blocks: RDD = self._context.emptyRDD()
        # Per fit: checkpointed tree count; previous level's lower-cover children and histograms.
        self._checkpointed: dict[int, int] = {}
        self._sides: dict[int, np.ndarray] = {}
        self._above: dict[int, bytes] = {}
        self._replay_work = 0.0

    def run_pass(self) -> None:
        """Grow the current tree of every unfinished fit by one level."""
        active = {
            fit_id: state
            for fit_id, state in enumerate(self._growths)
            if not state.is_done
        }
        self._store_margins_if_due(active)
        steps = self._steps(active)
        for fit_id, splits, rank_counts, sums in self._splits(steps):
            state, splits = active[fit_id], np.frombuffer(splits, SPLIT)
            previous_levels = state.levels
            state.advance(splits, np.frombuffer(rank_counts, np.int64))
            if state.levels > previous_levels or state.is_done:
                self._sides.pop(fit_id, None)
                self._above.pop(fit_id, None)
                if steps[fit_id].keeps_sums and not state.is_done:
                    self._sides[fit_id], self._above[fit_id] = (
                        splits["cover"].argmin(axis=1),
                        sums,
                    )

    def release(self) -> None:
        """Unpersist the cached blocks and release the broadcast bins."""
        self._blocks.unpersist()
        self._passes.release()

    def _steps(self, active: dict[int, FitState]) -> Steps:
        steps = {}
        cell_budget = MAX_HISTOGRAM_CELLS * KEPT_SHARE
        for fit_id, state in active.items():
            step = state.step()
            num_cells = 2**step.level * (len(self._bins.feature) + 1)
            keeps_sums = (
                step.level + 1 < state.fit.settings.max_depth
                and num_cells <= cell_budget
            )
            cell_budget -= num_cells * keeps_sums
            steps[fit_id] = step._replace(
                sides=self._sides.get(fit_id), keeps_sums=keeps_sums
            )
        return steps

    def _splits(self, steps: Steps) -> list[tuple]:
        """Run one pass and return the chosen splits as ``SPLITS_SCHEMA`` rows."""
        sums = self._blocks.mapPartitions(self._task("sum_gradients", steps))
        payload = {
            fit_id: step.without_trees().plain() for fit_id, step in steps.items()
        }
        share_per_node = self._shards * len(self._bins.feature) / MAX_HISTOGRAM_CELLS
        shares = [step.summed_nodes * share_per_node for step in steps.values()]
        is_small = (
            sum(shares) <= COLLECTED_SHARE and max(shares) <= COLLECTED_SHARE_PER_FIT
        )
        if is_small and self._shards <= MERGE_FAN_IN:
            split_batches = self._worker.choose_splits(
                sums.collect(), payload, self._above
            )
            return [
                tuple(row.values())
                for batch in split_batches
                for row in batch.to_pylist()
            ]
        parent_sums = self._context.broadcast(self._above)
        try:
            sums_by_fit = self._gather_by_fit(self._as_table(sums, SUMS_SCHEMA), steps)
            choose_splits = self._passes.task("choose_splits", payload, parent_sums)
            return sums_by_fit.mapInArrow(choose_splits, SPLITS_SCHEMA).collect()
        finally:
            parent_sums.destroy()

    def _store_margins_if_due(self, active: dict[int, FitState]) -> None:
        tree_counts = {fit_id: state.finished_trees for fit_id, state in active.items()}
        unsaved = max(
            n - self._checkpointed.get(fit_id, 0) for fit_id, n in tree_counts.items()
        )
        needs_checkpoint = not self._checkpointed or unsaved >= REPLAYED_TREES
        replayed = [
            state.finished_trees - state.trees_in_margins for state in active.values()
        ]
        self._replay_work += (
            sum(replayed) * self._members / (self._shards * self._lanes)
        )
        is_over_budget = self._replay_work >= REPLAYED_MEMBERS_TIMES_TREES
        if not (
            needs_checkpoint or (is_over_budget and max(replayed) >= MIN_REPLAYED_TREES)
        ):
            return
        self._replay_work = 0.0
        steps = {fit_id: state.step() for fit_id, state in active.items()}
        previous_blocks = self._blocks
        update_margins = self._task("store_margins", steps)
        try:
            updated = previous_blocks.mapPartitions(update_margins)
            if needs_checkpoint:
                if self._checkpointed:
                    blocks_df = self._as_table(updated, BLOCKS_SCHEMA)
                else:
                    blocks_df = self._binned.mapInArrow(update_margins, BLOCKS_SCHEMA)
                updated = materialize(blocks_df).rdd.mapPartitions(
                    self._passes.task("as_batches")
                )
                self._checkpointed = tree_counts
            self._blocks = updated.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            self._blocks.count()
        finally:
            previous_blocks.unpersist()
        for state in active.values():
            state.trees_in_margins = state.finished_trees

    def _gather_by_fit(self, sums: DataFrame, steps: Steps) -> DataFrame:
        """Repartition histograms by fit, pre-merging to at most ``MERGE_FAN_IN`` per fit."""
        merge = self._passes.task("merge_sums")
        num_fits = len(self._growths)
        rows_per_fit = self._shards
        while rows_per_fit > MERGE_FAN_IN:
            num_groups = math.ceil(rows_per_fit / MERGE_FAN_IN)
            partition_id = F.col("fit") * num_groups + F.col("source") % num_groups
            salted = sums.withColumn("source", F.spark_partition_id())
            salted = salted.repartitionById(num_fits * num_groups, partition_id)
            sums = salted.mapInArrow(merge, SUMS_SCHEMA)
            rows_per_fit = num_groups
        num_cells = sum(2**step.level for step in steps.values()) * len(
            self._bins.feature
        )
        num_tasks = max(
            self._shards * self._lanes, math.ceil(num_cells / MAX_HISTOGRAM_CELLS)
        )
        return sums.repartitionById(min(num_fits, num_tasks), F.col("fit"))

    def _as_table(self, batches: RDD, schema: str) -> DataFrame:
        rows = batches.mapPartitions(self._passes.task("as_rows"))
        return self._spark.createDataFrame(rows, schema, verifySchema=False)

    def _task(self, method: str, steps: Steps) -> Callable:
        return self._passes.task(
            method, {fit_id: step.plain() for fit_id, step in steps.items()}
        )


def _save_checkpoint(
    states: Sequence[FitState], checkpoint: StoredTable, df: DataFrame
) -> None:
    boosters = {
        str(fit_id): Booster(s.intercept, s.forest) for fit_id, s in enumerate(states)
    }
    counters = [{"levels": state.levels, "hits": state.hits} for state in states]
    checkpoint.replace(tree_table(df.sparkSession, boosters), {"fits": counters})


def _restore_checkpoint(states: Sequence[FitState], checkpoint: StoredTable) -> None:
    boosters = read_boosters(checkpoint.read())
    for fit_id, (state, saved) in enumerate(
        zip(states, checkpoint.notes["fits"], strict=True)
    ):
        state.forest = boosters[str(fit_id)].forest
        state.levels, state.hits = saved["levels"], list(saved["hits"])
