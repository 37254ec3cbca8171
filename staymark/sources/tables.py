"""Readers for input tables and bundles, using their declared schemas."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymark.operators.frames import union_all
from staymark.sources.csv_files import read_csv
from staymark.sources.folders import Folder
from staymark.sources.schemas import (
    BUNDLE_SCHEMAS,
    CSV_NAMES,
    LABEL_VALUES,
    SCHEMAS,
    TEST,
    TRAIN,
    table_name,
)
from staymark.sources.stored import AppendOnlyTable, StoredTable, result_path

# Table where ingestion stores treated members' label rows, which may supersede earlier rows.
TREATED_LABELS = "treated_labels"
# Set to false for exports without quoted line breaks, so that jobs can split large CSV files.
MULTI_LINE_SETTING = "spark.staymark.csv.multiLine"


@dataclass(frozen=True)
class Bundle:
    """The tables of one population: three activity logs and one label row per member."""

    app_usage: DataFrame
    web_visits: DataFrame
    claims: DataFrame
    churn_labels: DataFrame

    @property
    def logs(self) -> dict[str, DataFrame]:
        """The three activity logs, keyed by name."""
        return {
            "app_usage": self.app_usage,
            "web_visits": self.web_visits,
            "claims": self.claims,
        }

    def untreated(self) -> Self:
        """Return a copy with the labels filtered to untreated members.

        The logs are not filtered, because all their rows determine the window end and vocabulary.
        """
        return replace(self, churn_labels=untreated(self.churn_labels))

    def to_records(self) -> DataFrame:
        """Union all four tables, for interfaces that take a single DataFrame.

        Each row has its source name in ``table`` and its values in a struct column of that name.
        Spark constant-folds filters on ``table``, so ``from_records`` scans only the source needed.
        """
        return union_all(
            df.select(F.lit(name).alias("table"), F.struct("*").alias(name))
            for name, df in vars(self).items()
        )

    @classmethod
    def from_records(cls, records: DataFrame) -> Self:
        """Rebuild a bundle from the output of ``to_records``."""
        tables = {
            name: records.filter(F.col("table") == name) for name in BUNDLE_SCHEMAS
        }
        return cls(**{name: df.select(f"{name}.*") for name, df in tables.items()})


def untreated(labels: DataFrame) -> DataFrame:
    """Filter labels to members whose outcome was not influenced by outreach."""
    return labels.filter(F.col("outreach") == 0)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    keep_extra: bool = False,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read ``<name>.parquet``, falling back to the table stored by a job and then to its CSV.

    With ``keep_extra``, columns not declared in the schema are kept after the declared ones.
    ``multi_line`` is passed to ``read_csv`` and defaults to the value of ``MULTI_LINE_SETTING``.
    """
    folder = Folder(spark, data_dir)
    schema = SCHEMAS[name]
    parquet_name = f"{name}.parquet"
    if name in CSV_NAMES and not folder.has(parquet_name):
        for table_cls in (StoredTable, AppendOnlyTable):
            if (table := table_cls(spark, folder.child(name))).exists:
                return _get_current_records(table.read(), folder, name)
        if folder.has(CSV_NAMES[name]):
            optional_columns = (
                ["churn"] if name == table_name(TEST, "churn_labels") else []
            )
            if multi_line is None:
                multi_line = (
                    spark.conf.get(MULTI_LINE_SETTING, "true").lower() != "false"
                )
            path = folder.child(CSV_NAMES[name])
            return read_csv(
                spark, path, schema, optional_columns, keep_extra, multi_line
            )
    if keep_extra:
        extra_df = spark.read.parquet(folder.child(parquet_name)).drop(*schema.names)
        schema = StructType([*schema, *extra_df.schema])
    return spark.read.schema(schema).parquet(folder.child(parquet_name))


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the most recently delivered label row for each member."""
    label_struct = F.struct("drop_id", "line_no", *LABEL_VALUES)
    latest = labels.groupBy("member_id").agg(F.max(label_struct).alias("line"))
    return latest.select("member_id", "line.*")


def read_bundle(
    spark: SparkSession, data_dir: str, split: str, extra_labels: bool = False
) -> Bundle:
    """Read the four tables of the ``train`` or ``test`` split, including treated members.

    With ``extra_labels``, the labels keep their undeclared columns.
    """

    def read(table: str) -> DataFrame:
        keep_extra = extra_labels and table == "churn_labels"
        return read_table(spark, data_dir, table_name(split, table), keep_extra)

    return Bundle(**{table: read(table) for table in BUNDLE_SCHEMAS})


def read_training_bundle(
    spark: SparkSession, data_dir: str, extra_labels: bool = False
) -> Bundle:
    """Read the bundle used to train churn models, with labels for untreated members only."""
    return read_bundle(spark, data_dir, TRAIN, extra_labels).untreated()


def read_scoring_bundle(
    spark: SparkSession, data_dir: str, extra_labels: bool = False
) -> Bundle:
    """Read the bundle to be scored. ``churn`` is null if outcomes are not yet known."""
    return read_bundle(spark, data_dir, TEST, extra_labels)


def read_scores(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Read ``(member_id, score)`` from ``scores_dir``, defaulting to the current model's scores."""
    if scores_dir is None:
        return read_table(spark, data_dir, "member_scores")
    scores = StoredTable(spark, result_path(spark, scores_dir, "scores")).read()
    return scores.withColumnRenamed("churn_probability", "score")


def read_labelled_scores(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Join the non-null scores from ``read_scores`` to the test labels."""
    scores = read_scores(spark, data_dir, scores_dir).filter(F.col("score").isNotNull())
    return scores.join(read_table(spark, data_dir, "test_churn_labels"), "member_id")


def _get_current_records(df: DataFrame, folder: Folder, name: str) -> DataFrame:
    if name.endswith("churn_labels") and "line_no" in df.columns:
        treated_labels = StoredTable(df.sparkSession, folder.child(TREATED_LABELS))
        if name == table_name(TRAIN, "churn_labels") and treated_labels.exists:
            df = df.unionByName(treated_labels.read())
        df = get_latest_labels(df)
    return df.select(*SCHEMAS[name].names)
