"""Scoring and persistence for a fitted churn model."""

import hashlib
from dataclasses import asdict, dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.models.forest import Booster, SparseEntries
from staymark.models.settings import TreeSettings
from staymark.models.storage import read_boosters, tree_table
from staymark.operators.digests import Digest
from staymark.operators.features import feature_vectors
from staymark.operators.metrics import DEFAULT_THRESHOLD
from staymark.operators.vocabulary import Vocabulary
from staymark.sources.stored import StoredTable, result_path
from staymark.sources.tables import Bundle


def probability(booster: Booster, features: Column | str = "features") -> Column:
    """Predict churn probability from a feature map column using a vectorized Arrow UDF."""

    @F.arrow_udf("double")
    def predict(feature_maps: pa.Array) -> pa.Array:
        return pa.array(booster.probabilities(SparseEntries.from_maps(feature_maps)))

    return predict(features)


@dataclass(frozen=True)
class ChurnModel:
    """A fitted booster with its vocabulary, hyperparameters and decision threshold.

    Churners are up-weighted in training, so scores rank members well but overstate their risk.
    """

    booster: Booster
    vocabulary: Vocabulary
    settings: TreeSettings
    threshold: float = DEFAULT_THRESHOLD

    @property
    def fingerprint(self) -> str:
        """A hash of all model state that can affect the scores."""
        digest = hashlib.sha256(
            repr((self.booster.intercept, self.vocabulary.summary)).encode()
        )
        for array in self.booster.forest:
            digest.update(array.tobytes())
        return digest.hexdigest()

    @property
    def needs_extra_labels(self) -> bool:
        """Whether the model uses any label columns as inputs."""
        return bool(self.vocabulary.label_inputs)

    def score(
        self, bundle: Bundle, end: Column | None = None, digest: Digest | None = None
    ) -> DataFrame:
        """Add ``churn_probability`` to each label row, as of ``end`` (default: the bundle's)."""
        vectors = feature_vectors(bundle, self.vocabulary, end, digest)
        return vectors.withColumn("churn_probability", probability(self.booster)).drop(
            "features"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model in a single commit, overwriting any existing model at ``path``."""
        metadata = {"settings": asdict(self.settings), "threshold": self.threshold}
        self.vocabulary.store(
            tree_table(spark, {"churn": self.booster}), path, metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model from ``path``, either its own location or a job's output directory."""
        table = StoredTable(spark, result_path(spark, path, "model"))
        return cls(
            booster=read_boosters(table.read())["churn"],
            vocabulary=Vocabulary.load(spark, table.path),
            settings=TreeSettings(**table.notes["settings"]),
            threshold=table.notes["threshold"],
        )
