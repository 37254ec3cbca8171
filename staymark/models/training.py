"""Training set preparation, model fitting and cross-validation."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymark.models.boosting import boost, fit_booster
from staymark.models.churn_model import ChurnModel
from staymark.models.folds import ClassCounts, assign_folds
from staymark.models.forest import Booster, SparseEntries
from staymark.models.growth import EARLY_STOPPING_ROUNDS, FitSpec, FitState
from staymark.models.settings import SEED, TreeSettings
from staymark.operators.digests import Digest
from staymark.operators.features import learn_features, to_vectors
from staymark.operators.frames import concurrently
from staymark.operators.metrics import DEFAULT_THRESHOLD
from staymark.operators.ranking import best_cutoffs, precision_curve
from staymark.operators.vocabulary import Vocabulary
from staymark.sources.schemas import LABEL_VALUES
from staymark.sources.stored import StoredTable
from staymark.sources.tables import Bundle
from staymark.sources.workspace import materialize

# (config ID, held-out fold). The fold is None for a model fitted on all members.
FoldKey = tuple[int, int | None]
Fitted = TypeVar("Fitted")


@dataclass(frozen=True)
class TrainingSet:
    """Label rows with materialized ``features``, and the vocabulary used to encode them."""

    vectors: DataFrame
    vocabulary: Vocabulary

    @classmethod
    def of(
        cls,
        bundle: Bundle,
        folds: int | None = None,
        seed: int = SEED,
        label_inputs: Sequence[str] = (),
        digest: Digest | None = None,
    ) -> Self:
        """Build a training set, adding a stratified ``fold`` column if ``folds`` is given."""
        required_cols = {"member_id", *LABEL_VALUES, *label_inputs}
        labels = bundle.churn_labels.drop(
            *set(bundle.churn_labels.columns) - required_cols
        )
        prepared_labels, digest = concurrently(
            labels.sparkSession,
            [
                lambda: labels if folds is None else assign_folds(labels, folds, seed),
                lambda: digest or Digest.packed(bundle),
            ],
        )
        training_bundle = replace(bundle, churn_labels=prepared_labels)
        members, vocabulary = learn_features(training_bundle, label_inputs, digest)
        return cls(materialize(to_vectors(members, vocabulary)), vocabulary)

    def checksum(self) -> int | None:
        """Return an order-independent hash of all member IDs, labels, folds and features."""
        row_hash = F.xxhash64(
            "member_id", "churn", "fold", F.sort_array(F.map_entries("features"))
        )
        return self.vectors.agg(F.bit_xor(row_hash)).first()[0]

    def fit(
        self,
        settings: TreeSettings = TreeSettings(),
        threshold: float = DEFAULT_THRESHOLD,
        seed: int = SEED,
    ) -> ChurnModel:
        """Fit class-weighted trees on all members, without early stopping."""
        booster = fit_booster(self.vectors, FitSpec(settings, seed))
        return ChurnModel(booster, self.vocabulary, settings, threshold)

    def fit_with_threshold(
        self,
        min_recall: float,
        settings: TreeSettings = TreeSettings(),
        seed: int = SEED,
    ) -> ChurnModel:
        """Fit on all members and cross-validate the decision threshold in the same passes."""
        specs = _build_fold_specs(self.vectors, {0: settings}, seed, patience=None)
        full_fit, *fold_fits = boost(
            self.vectors, [FitSpec(settings, seed), *specs.values()]
        )
        boosters = {
            key: state.booster for key, state in zip(specs, fold_fits, strict=True)
        }
        curve = precision_curve(held_out_scores(self.vectors, boosters))
        threshold = best_cutoffs(curve, [min_recall]).first().threshold
        return ChurnModel(full_fit.booster, self.vocabulary, settings, threshold)


def fit_and_digest_concurrently(
    fit: Callable[[], Fitted], bundle: Bundle
) -> tuple[Fitted, Digest]:
    """Run ``fit`` while using idle cores to build the digest of the bundle to be scored."""
    spark = bundle.churn_labels.sparkSession
    fitted, digest = concurrently(spark, [fit, lambda: Digest.packed(bundle)])
    return fitted, digest


def fit_folds(
    vectors: DataFrame,
    candidates: Mapping[int, TreeSettings],
    seed: int = SEED,
    patience: int = EARLY_STOPPING_ROUNDS,
    checkpoint: StoredTable | None = None,
    with_refits: bool = False,
) -> dict[FoldKey, FitState]:
    """Fit each candidate once per fold, using the held-out fold only for early stopping.

    If ``with_refits`` is set, each candidate is also fitted on all members. This adds one fold's
    work to the existing passes and avoids hundreds of extra passes to refit the best candidate.
    """
    specs = _build_fold_specs(vectors, candidates, seed, patience)
    if with_refits:
        specs |= {
            (i, None): FitSpec(settings, seed)
            for i, settings in sorted(candidates.items())
        }
    return dict(
        zip(specs, boost(vectors, list(specs.values()), checkpoint), strict=True)
    )


def held_out_scores(
    vectors: DataFrame, boosters: Mapping[FoldKey, Booster]
) -> DataFrame:
    """Compute an out-of-fold score for each member and configuration."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold_ids = batch["fold"].to_numpy()
            for (config_id, fold), booster in boosters.items():
                members = batch.filter(fold_ids == fold)
                yield pa.record_batch(
                    {
                        "config_id": np.full(members.num_rows, config_id, np.int64),
                        **{
                            name: members[name]
                            for name in ("member_id", "churn", "fold")
                        },
                        "trees": np.full(
                            members.num_rows, booster.forest.size, np.int32
                        ),
                        "score": booster.probabilities(
                            SparseEntries.from_maps(members["features"])
                        ),
                    }
                )

    schema = (
        "config_id long, member_id long, churn int, fold int, trees int, score double"
    )
    return vectors.select("member_id", "churn", "fold", "features").mapInArrow(
        score_batches, schema
    )


def _build_fold_specs(
    vectors: DataFrame,
    candidates: Mapping[int, TreeSettings],
    seed: int,
    patience: int | None,
) -> dict[FoldKey, FitSpec]:
    folds = ClassCounts.of(vectors).folds
    return {
        (config_id, fold): FitSpec(
            settings, seed + fold, held_out=fold, patience=patience
        )
        for config_id, settings in sorted(candidates.items())
        for fold in folds
    }
