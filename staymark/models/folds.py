"""Stratified folds and class weights."""

from collections import Counter
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.models.settings import SEED
from staymark.operators.frames import collect_bounded, quoted_columns
from staymark.operators.running import with_position

NUM_FOLDS = 10
MAX_FOLDS = 1000


def assign_folds(
    labels: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold``, assigned round-robin within each churn class in seeded hash order."""
    if not 2 <= num_folds <= MAX_FOLDS:
        raise ValueError(f"cross-validation needs from 2 to {MAX_FOLDS} folds")
    hashed = labels.withColumn("_lot", F.xxhash64(F.lit(seed), "member_id"))
    ranked = with_position(hashed, ["churn", "_lot", "member_id"], "_turn")
    fold = ((F.col("_turn") - 1) % num_folds + 1).cast("int")
    return ranked.select(*quoted_columns(labels), fold.alias("fold"))


@dataclass(frozen=True)
class ClassCounts:
    """Member counts by ``(fold, churn)``."""

    counts: Counter[tuple[int, int]]

    @classmethod
    def of(cls, members: DataFrame) -> Self:
        """Count members by fold and class. Without a ``fold`` column, all are in fold 0."""
        fold = F.col("fold") if "fold" in members.columns else F.lit(0).alias("fold")
        rows = collect_bounded(
            members.groupBy(fold, "churn").count(), 2 * MAX_FOLDS, "folds"
        )
        return cls(Counter({(fold_id, churn): count for fold_id, churn, count in rows}))

    @property
    def folds(self) -> list[int]:
        """The sorted IDs of the non-empty folds."""
        return sorted({fold for fold, _ in self.counts})

    def fold_size(self, fold: int | None) -> int:
        """Return the number of members in a fold."""
        return self.counts[fold, 0] + self.counts[fold, 1]

    def outside(self, held_out: int | None, churn: int) -> int:
        """Return the number of members in a class, excluding the held-out fold."""
        return sum(self.counts[fold, churn] for fold in self.folds if fold != held_out)

    def churner_weight(self, held_out: int | None = None) -> float:
        """Return the positive class weight that balances churners and non-churners in training."""
        return self.outside(held_out, 0) / max(self.outside(held_out, 1), 1)

    def weights(self, held_out: int | None = None) -> Column:
        """Return a sample weight column that balances the classes."""
        return F.when(F.col("churn") == 1, self.churner_weight(held_out)).otherwise(1.0)

    def require_both_classes(self, label: str = "churn") -> Self:
        """Raise ``ValueError`` unless every label is 0 or 1 and both classes are present."""
        if (classes := {churn for _, churn in self.counts}) != {0, 1}:
            raise ValueError(
                f"fitting needs both classes of {label}, 0 and 1, not {[*classes]}"
            )
        return self
