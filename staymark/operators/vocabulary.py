"""The feature vocabulary, which maps terms to feature names and positions.

The vocabulary is fitted once on the training logs and stored with feature tables and models, so
scoring data always has the columns the model was trained on. It is a DataFrame of arbitrary size:
only its counts and the column names of a wide table are ever collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.operators.activity import (
    ACTIVITY_FEATURES,
    APP_FEATURES,
    CLAIMS_FEATURES,
    TENURE_FEATURES,
    WEB_FEATURES,
)
from staymark.operators.frames import (
    TableSize,
    lookup_join,
    alias_columns,
    small_table,
    explode_rows,
)
from staymark.operators.running import with_position
from staymark.operators.terms import CHAPTER, CODE, TOPIC
from staymark.sources.stored import CommitMetadata, StoredTable
from staymark.sources.workspace import materialize

_COLUMN_PREFIXES = {TOPIC: "topic", CHAPTER: "claim_chapter", CODE: "icd"}
_READABLE_LENGTH = 40
_TERMS_PATH = "_vocabulary/terms"

# Features grouped by data source, in the canonical order shared by tables, vectors and models.
# A name ending in a colon expands to the counts, or the ratios, of all terms of that kind.
_FEATURE_GROUPS = {
    "app": APP_FEATURES,
    "web": (*WEB_FEATURES, f"{TOPIC}:", f"{TOPIC}_ratio:"),
    "claims": (*CLAIMS_FEATURES, f"{CHAPTER}:", f"{CODE}:", f"{CODE}_ratio:"),
    "tenure": TENURE_FEATURES,
}


class FeatureSpan(NamedTuple):
    """The index range of a single feature, or of the counts or ratios of all terms of a kind."""

    name: str
    block: str
    positions: range


@dataclass(frozen=True)
class Vocabulary:
    """The known terms, and any numeric label columns used as model inputs.

    Attributes:
        terms: ``(kind, term, term_no)``, numbered from 1 within each kind in code point order.
        sizes: The number of terms of each kind.
        checksum: A hash of all terms.
        text_bytes: The total length of all terms in bytes.
        label_inputs: The label columns appended as the last features.
    """

    terms: DataFrame
    sizes: Mapping[str, int]
    checksum: str
    text_bytes: int
    label_inputs: tuple[str, ...] = ()

    @classmethod
    def learn(cls, mentions: DataFrame) -> Self:
        """Build a vocabulary from the distinct ``(kind, term)`` pairs, ignoring null terms."""
        distinct_terms = (
            mentions.select("kind", "term").filter(F.col("term").isNotNull()).distinct()
        )
        terms = materialize(
            with_position(distinct_terms, ["term"], "term_no", by=["kind"])
        )
        counts = [F.count_if(F.col("kind") == kind) for kind in _COLUMN_PREFIXES]
        digest = F.hex(F.zeroifnull(F.bit_xor(F.xxhash64("kind", "term"))))
        byte_length = F.zeroifnull(F.sum(F.octet_length("term")))
        checksum, text_bytes, *sizes = terms.agg(digest, byte_length, *counts).first()
        return cls(
            terms, dict(zip(_COLUMN_PREFIXES, sizes, strict=True)), checksum, text_bytes
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the vocabulary of the table or model at ``path``; valid until it is overwritten."""
        if (metadata := StoredTable(spark, path).notes.get("vocabulary")) is None:
            raise FileNotFoundError(f"no vocabulary has been written to {path}")
        reader = spark.read.schema("kind string, term string, term_no long")
        terms = reader.parquet(f"{path}/{_TERMS_PATH}")
        return cls(terms, **metadata).with_label_inputs(metadata["label_inputs"])

    def store(
        self, df: DataFrame, path: str, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the table at ``path`` with ``df`` and this vocabulary in a single commit."""
        metadata = {**(metadata or {}), "vocabulary": self.summary}
        table = StoredTable(df.sparkSession, path)
        return table.replace(df, metadata, attached={_TERMS_PATH: self.terms}).read()

    def with_label_inputs(self, columns: Sequence[str]) -> Self:
        """Return a copy with the given label columns, such as ``outreach``, as its last features.

        A column with the same name as an activity feature replaces that feature instead.
        """
        if "churn" in columns:
            raise ValueError("churn is the target and cannot be a model input")
        if reserved := [
            name for name in columns if name.lower() == "fold" or name.endswith(":")
        ]:
            raise ValueError(f"rename {reserved} to use them as model inputs")
        return replace(self, label_inputs=tuple(columns))

    @property
    def summary(self) -> CommitMetadata:
        """Metadata that identifies the feature set, excluding the terms themselves."""
        names = ("sizes", "checksum", "text_bytes", "label_inputs")
        return {name: getattr(self, name) for name in names}

    @cached_property
    def spans(self) -> dict[str, FeatureSpan]:
        """The feature spans keyed by name, in position order."""
        extra_inputs = [
            name for name in self.label_inputs if name not in ACTIVITY_FEATURES
        ]
        blocks = {**_FEATURE_GROUPS, "labels": extra_inputs}
        entries = [(name, block) for block, names in blocks.items() for name in names]
        sizes = [
            self.sizes[name[:-1].removesuffix("_ratio")] if name.endswith(":") else 1
            for name, _ in entries
        ]
        return {
            name: FeatureSpan(name, block, range(end - size, end))
            for (name, block), size, end in zip(
                entries, sizes, accumulate(sizes), strict=True
            )
        }

    @property
    def width(self) -> int:
        """The number of features."""
        return sum(len(span.positions) for span in self.spans.values())

    @property
    def size(self) -> TableSize:
        """The row count and text size of the terms table."""
        return TableSize(sum(self.sizes.values()), self.text_bytes)

    def term_table(self) -> DataFrame:
        """Return each term with its count column name and its count and ratio feature positions."""
        return self.terms.withColumns(
            {
                "column_name": _column_name("count"),
                "count_position": self._position(":"),
                "ratio_position": self._position("_ratio:"),
            }
        )

    def feature_table(self) -> DataFrame:
        """Map each exact feature name to its wide-table column.

        Returns ``(position, feature, block, column)``.
        """
        fixed_features = [
            (span.positions.start, name, span.block, name)
            for name, span in self.spans.items()
            if not name.endswith(":")
        ]
        measures = explode_rows(
            alias_columns(
                position=self._position(suffix),
                feature=F.concat("kind", F.lit(suffix), "term"),
                block=F.when(F.col("kind") == TOPIC, "web").otherwise("claims"),
                column=_column_name(measure),
            )
            for measure, suffix in (("count", ":"), ("ratio", "_ratio:"))
        )
        term_features = self.terms.select(measures).dropna(subset="position")
        ddl = "position int, feature string, block string, column string"
        return small_table(self.terms.sparkSession, fixed_features, ddl).union(
            term_features
        )

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add the ``feature`` name to each member row by joining on ``position``."""
        names = self.feature_table().select("position", "feature")
        return lookup_join(df, names, ["position"], spread_by="member_id")

    def _position(self, suffix: str) -> Column:
        offsets = [
            F.when(F.col("kind") == kind, self.spans[kind + suffix].positions.start)
            for kind in self.sizes
            if kind + suffix in self.spans
        ]
        return (F.coalesce(*offsets) + F.col("term_no") - 1).cast("int")


def _column_name(measure: str) -> Column:
    """Build a sanitized column name; ``term_no`` avoids collisions such as ``Sleep``/``sleep``."""
    prefixes = [
        F.when(F.col("kind") == kind, prefix)
        for kind, prefix in _COLUMN_PREFIXES.items()
    ]
    sanitized = F.regexp_replace(
        F.substring("term", 1, _READABLE_LENGTH), "[^A-Za-z0-9]", "_"
    )
    term_no = F.col("term_no").cast("string")
    return F.concat_ws("_", F.coalesce(*prefixes), term_no, sanitized, F.lit(measure))
