"""Per-model training state, including the trees built so far and early stopping."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np

from staymark.models.folds import ClassCounts
from staymark.models.forest import Booster, Forest, nodes_at_level
from staymark.models.histograms import Positions, Step
from staymark.models.settings import SEED, TreeSettings
from staymark.models.top_k import TopKSearch

EARLY_STOPPING_ROUNDS = 50

# Early stopping monitors precision among the top-scoring 25% of the held-out fold.
TOP_K_FRACTION = 0.25


@dataclass(frozen=True)
class FitSpec:
    """Training configuration for one model.

    Attributes:
        settings: The tree hyperparameters.
        seed: The random seed for member and feature subsampling.
        held_out: The validation fold, whose labels are never used to build the trees.
        patience: Stop after this many boosting rounds without improvement in held-out precision.
        balanced: Whether to weight churners so that both classes have equal total weight.
        without: The indices or index ranges of features to exclude.
        only: If given, restrict training to the features at these indices.
    """

    settings: TreeSettings = TreeSettings()
    seed: int = SEED
    held_out: int | None = None
    patience: int | None = None
    balanced: bool = True
    without: Positions = ()
    only: Positions | None = None


class FitState:
    """Training state of one fit. ``hits`` counts churners in the held-out top k after each tree."""

    def __init__(self, fit: FitSpec, counts: ClassCounts):
        self.fit = fit
        self.churner_weight = (
            counts.churner_weight(fit.held_out) if fit.balanced else 1.0
        )
        churners = counts.outside(fit.held_out, 1) * self.churner_weight
        self.intercept = math.log(
            max(churners, 0.5) / max(counts.outside(fit.held_out, 0), 0.5)
        )
        validation_size = counts.fold_size(fit.held_out) if fit.patience else 0
        self.top_k = math.ceil(validation_size * TOP_K_FRACTION)
        self.forest = Forest.blank(fit.settings.trees, fit.settings.max_depth)
        self.levels = 0
        self.hits: list[int] = []
        self.trees_in_margins = 0
        self._search: TopKSearch | None = None

    @property
    def finished_trees(self) -> int:
        """The number of fully grown trees."""
        return self.levels // self.fit.settings.max_depth

    @property
    def kept_trees(self) -> int:
        """The earliest round with the best held-out precision, or the latest if none is scored."""
        return self.hits.index(max(self.hits)) + 1 if self.hits else self.finished_trees

    @property
    def is_done(self) -> bool:
        """Whether training has completed or stopped early."""
        if not self.top_k:
            return self.finished_trees == self.forest.size
        num_evals = len(self.hits)
        return (
            num_evals == self.forest.size
            or num_evals - self.kept_trees >= self.fit.patience
        )

    @property
    def booster(self) -> Booster:
        """The model, truncated to the first ``kept_trees`` trees."""
        return Booster(self.intercept, self.forest.trees(0, self.kept_trees))

    def step(self) -> Step:
        """Build the ``Step`` describing what the next pass must compute for this fit."""
        tree, level = divmod(self.levels, self.fit.settings.max_depth)
        if self.top_k and tree > len(self.hits) and self._search is None:
            self._search = TopKSearch.start(self.top_k, self.forest.value[:tree])
        return Step(
            settings=vars(self.fit.settings),
            intercept=self.intercept,
            churner_weight=self.churner_weight,
            held_out=self.fit.held_out,
            without=self.fit.without,
            only=self.fit.only,
            level=level,
            seed=self._tree_seed(tree),
            search=self._search,
            finished=self.forest.trees(self.trees_in_margins, tree)._replace(
                gain=None, cover=None
            ),
            growing=self.forest.trees(tree, tree + 1).splits.ravel()[: 2**level - 1],
        )

    def advance(self, splits: np.ndarray, rank_counts: np.ndarray) -> None:
        """Apply the results of a pass: the current tree's next level and the held-out counts.

        The previous round's top-k search runs while the next tree grows. In the rare case that it
        takes more passes than the tree has levels, the final level is deferred until it finishes.
        """
        if self._search is not None:
            self._search = self._search.narrowed(rank_counts)
            if not self._search.open_places:
                self.hits.append(self._search.hits)
                self._search = None
        tree, level = divmod(self.levels, self.fit.settings.max_depth)
        is_last_level = level == self.fit.settings.max_depth - 1
        if tree == self.forest.size or (is_last_level and self._search is not None):
            return
        self.forest.feature[tree, nodes_at_level(level)] = splits["feature"]
        self.forest.threshold[tree, nodes_at_level(level)] = splits["threshold"]
        self.forest.gain[tree, nodes_at_level(level)] = splits["gain"]
        if is_last_level:
            self.forest.value[tree] = splits["value"].ravel()
            self.forest.cover[tree] = splits["cover"].ravel()
        self.levels += 1

    def _tree_seed(self, tree: int) -> int:
        digest = hashlib.blake2b(
            f"{self.fit.seed}/{tree}".encode(), digest_size=8
        ).digest()
        return int.from_bytes(digest)
