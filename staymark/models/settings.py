"""Hyperparameters of the boosted trees, and the search grid used to tune them."""

import json
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np

SEED = 42
TREES = 100
CANDIDATES = 12
QUANTILES = 64

# The search space used when no candidates are given: 576 combinations.
DEFAULT_GRID = {
    "learning_rate": (0.03, 0.05, 0.1),
    "max_depth": (3, 4, 5),
    "min_child_weight": (1, 3),
    "subsample": (0.7, 0.85),
    "colsample_bytree": (0.7, 0.9),
    "reg_lambda": (1.0, 3.0),
    "reg_alpha": (0.0, 0.5),
    "gamma": (0.0, 0.5),
}

MAX_DEPTH = 10


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for one boosted tree model.

    Attributes:
        learning_rate: The shrinkage factor applied to each tree's Newton step.
        max_depth: The maximum number of splits from the root to a leaf.
        min_child_weight: The minimum Hessian sum in each child of a split.
        subsample: The fraction of members sampled for each tree.
        colsample_bytree: The fraction of features sampled for each tree.
        reg_lambda: The L2 penalty on leaf values.
        reg_alpha: The L1 penalty on leaf values.
        gamma: The gain that a split must exceed.
        trees: The number of boosting rounds.
        quantiles: The number of quantiles for feature binning; models fitted together use the largest.
    """

    learning_rate: float = 0.05
    max_depth: int = 4
    min_child_weight: float = 1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    reg_lambda: float = 1.0
    reg_alpha: float = 0.0
    gamma: float = 0.0
    trees: int = TREES
    quantiles: int = QUANTILES

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must be from 1 to {MAX_DEPTH}")
        if not (0 < self.subsample <= 1 and 0 < self.colsample_bytree <= 1):
            raise ValueError(
                "subsample and colsample_bytree must be above 0 and at most 1"
            )
        if min(self.trees, self.quantiles) < 1 or self.learning_rate <= 0:
            raise ValueError("trees, quantiles and learning_rate must be positive")
        if min(self.min_child_weight, self.reg_lambda, self.reg_alpha, self.gamma) < 0:
            raise ValueError("weights, penalties and gains cannot be negative")

    @classmethod
    def from_config(cls, config: Mapping[str, Any], trees: int = TREES) -> Self:
        """Build settings from a row of a configuration table."""
        return cls(trees=trees, **{name: config[name] for name in DEFAULT_GRID})

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse settings from a string such as ``max_depth=3,learning_rate=0.1``."""
        return cls(**parse_settings(text))


def parse_settings(text: str) -> dict[str, Any]:
    """Parse comma-separated ``name=value`` pairs, keeping non-JSON values as strings."""
    settings = dict(pair.split("=") for pair in text.split(",") if pair)
    return {name: parse_value(value) for name, value in settings.items()}


def parse_value(text: str) -> Any:
    """Parse ``text`` as JSON, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def sample_grid(
    grid: Mapping[Any, Sequence], count: int, seed: int = SEED
) -> list[dict]:
    """Sample up to ``count`` distinct parameter combinations without enumerating the grid."""
    shape = [len(values) for values in grid.values()]
    indices, points = range(math.prod(shape)), []
    for index in random.Random(seed).sample(indices, min(count, len(indices))):
        choices = zip(grid.items(), np.unravel_index(index, shape), strict=True)
        points.append({name: values[choice] for (name, values), choice in choices})
    return points


def sample_configs(count: int = CANDIDATES, seed: int = SEED) -> list[dict[str, Any]]:
    """Sample distinct configurations from the default grid, each with a 1-based ``config_id``."""
    points = sample_grid(DEFAULT_GRID, count, seed)
    return [
        {"config_id": config_id, **point}
        for config_id, point in enumerate(points, start=1)
    ]
